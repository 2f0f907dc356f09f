"""Convert model scores to predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

WIN_THRESHOLD = 0.5


def predicted_class(probability_col: str = "win_probability") -> Column:
    """Return the model's predicted class: 1 only if the probability exceeds ``WIN_THRESHOLD``."""
    return (col(probability_col) > WIN_THRESHOLD).cast("int")


def baseline_class(probability_col: str = "stage_probability") -> Column:
    """Return the sales team's baseline class, which counts exactly ``WIN_THRESHOLD`` as a win."""
    return (col(probability_col) >= WIN_THRESHOLD).cast("int")


def round_clamp_days(days: Column | str) -> Column:
    """Round to whole days (half to even) and clamp negatives to zero, preserving nulls."""
    rounded = rint(days)
    return when(rounded < 0, 0).otherwise(rounded).cast("int")
