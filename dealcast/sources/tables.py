"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dealcast import schema

SCHEMAS = {
    "snapshot_lines": schema.SNAPSHOT_LINES,
    "movement_export": schema.MOVEMENT_EXPORT,
    "stage_export": schema.STAGE_EXPORT,
    "inbox_lines": schema.INBOX_LINES,
    "deal_register": schema.DEAL_REGISTER,
    "deal_products": schema.DEAL_PRODUCTS,
    "stage_changes": schema.STAGE_CHANGES,
    "forecast_log": schema.FORECAST_LOG,
    "won_deals": schema.WON_DEALS,
    "price_list": schema.PRICE_LIST,
    "stage_catalog": schema.STAGE_CATALOG,
    "stage_aliases": schema.STAGE_ALIASES,
}

# The sales stages in funnel order, with the sales team's win probability and typical days to close.
STANDARD_STAGES = [
    ("1. Marketing", 0.05, 154),
    ("2. Prospect", 0.1, 112),
    ("3. Discovery", 0.25, 91),
    ("4. Identify Pains", 0.5, 63),
    ("5. Value Proposition", 0.8, 42),
    ("6. Final bid", 0.9, 28),
    ("Won", 1.0, 0),
    ("Lost", 0.0, 0),
]

# Mapping from raw CRM stage labels to canonical stage names.
STANDARD_ALIASES = [
    ("1. Marketing Converter", "1. Marketing"),
    ("2. Prospect & Account Building", "2. Prospect"),
    ("4. Identify pains and Building value pro", "4. Identify Pains"),
    ("5. Validating benefits & value", "5. Value Proposition"),
    ("6. Final bid and negotiation", "6. Final bid"),
    ("7. Closing", "6. Final bid"),
    ("Closed Won", "Won"),
    ("Closed Lost", "Lost"),
    ("On Hold", "Lost"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising if a required column is missing or has the wrong type."""
    return schema.conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), SCHEMAS[name], name
    )


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the default stage catalog."""
    return spark.createDataFrame(STANDARD_STAGES, schema.STAGE_CATALOG)


def standard_aliases(spark: SparkSession) -> DataFrame:
    """Return the default stage aliases."""
    return spark.createDataFrame(STANDARD_ALIASES, schema.STAGE_ALIASES)
