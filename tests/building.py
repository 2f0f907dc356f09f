"""Builders for small synthetic test inputs."""

import contextlib
import datetime
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealcast.schema import MOVEMENT_EXPORT, SNAPSHOT_LINES

day = datetime.date.fromisoformat


def week(week_number: int) -> datetime.date:
    """Return the Thursday of the given zero-based week of 2019."""
    return day("2019-01-03") + datetime.timedelta(weeks=week_number)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_line(
    deal: str, week_number: int, stage: str | None = "1. Marketing", **overrides
) -> dict:
    """Return a snapshot line with valid defaults and ``overrides`` applied."""
    return {
        "upload_date": week(week_number),
        "opportunity_name": deal,
        "industry": "Industry_1",
        "region": "Region_1",
        "customer": "Customer_1",
        "campaign": "Campaign_1",
        "customer_type": "New Business",
        "owner": "Owner_1",
        "stage": stage,
        "product": "a",
        "price": 100.0,
        "amount": 1,
        "volume": 100.0,
        "expected_closing": 28,
        "created": day("2019-01-01"),
        "last_stage": "1. Marketing",
        **overrides,
    }


def make_movement(deal: str | None, dt_date: str | None, **overrides) -> dict:
    """Return a movement export row with valid defaults and ``overrides`` applied."""
    return {
        "dt_date": dt_date,
        "op_opportunity": deal,
        "industry": "Mining",
        "region_n": "North",
        "account": "Example Works",
        "ca_campaign": "Fair",
        "customer_type": "New Business",
        "own_owner": "First Seller",
        "product_code": "P-1",
        "price": 10.0,
        "quantity": 2,
        "line_value": 20.0,
        "estimated_close": "31.3.2019",
        "created_on": "01.01.2019",
        **overrides,
    }


def _add_row_numbers(rows: Iterable[dict]) -> list[dict]:
    return [{"row_no": row_no, **row} for row_no, row in enumerate(rows)]


def lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a snapshot lines DataFrame, defaulting ``row_no`` to each row's index."""
    return table(spark, SNAPSHOT_LINES, _add_row_numbers(rows))


def make_resolved_deals(spark: SparkSession, num_deals: int) -> DataFrame:
    """Create lines for ``num_deals`` deals, each open for one to five weeks, then won or lost."""
    history = []
    for i in range(num_deals):
        attributes = {
            "customer": f"Customer_{i % 9}",
            "owner": f"Owner_{i % 4}",
            "product": "abc"[i % 3],
        }
        stages = ["2. Prospect"] * (i % 5 + 1) + ["Won" if i % 7 < 3 else "Lost"]
        history += [
            make_line(str(i), *week_stage, volume=10.0 * i, **attributes)
            for week_stage in enumerate(stages)
        ]
    return lines(spark, history)


def movements(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a movement export DataFrame, defaulting ``row_no`` to each row's index."""
    return table(spark, MOVEMENT_EXPORT, _add_row_numbers(rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


@contextlib.contextmanager
def override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
