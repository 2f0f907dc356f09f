"""Split a stored table into batches to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

BATCHES = 3


def split_into_range_batches(
    df: DataFrame, order_by: Column | str, num_batches: int = BATCHES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` equal-width ranges of integer column ``order_by``.

    Each batch is a range filter, so it reads only the files that overlap its range.
    """
    order_col = col(order_by) if isinstance(order_by, str) else order_by
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return [df]
    boundaries = sorted(
        {low + (high + 1 - low) * n // num_batches for n in range(num_batches + 1)}
    )
    return [
        df.filter(order_col.between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
