"""Jobs for reproducible random splitting, sampling and assignment of deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from dealcast.operators import sampling
from dealcast.schema import DEAL_KEY
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.workspace import checkpoint

__all__ = [
    "split_deals",
    "approx_split_deals",
    "sample_deals",
    "weighted_product_sample",
    "weighted_owner_assignment",
]


def split_deals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out exactly 30% of all deals, and write that ``split`` for all models to share."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    deals = checkpoint(lines.groupBy(DEAL_KEY).agg(count("*").alias("line_count")))
    return OutputFolder(spark, output).write(
        "split", sampling.group_split(deals, DEAL_KEY)
    )


def approx_split_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 30% of deals, keeping assignments stable as new uploads arrive."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return sampling.group_split(lines.select("row_no", DEAL_KEY), DEAL_KEY, exact=False)


def sample_deals(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Randomly sample an exact number of registered deals, without replacement."""
    return sampling.sample_rows(
        read_table(spark, data_dir, "deal_register"), DEAL_KEY, size
    )


def weighted_product_sample(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Sample up to ``size`` products per deal, weighted by amount and without replacement."""
    products = read_table(spark, data_dir, "deal_products").filter(isnotnull("product"))
    candidates = products.groupBy(DEAL_KEY, "product").agg(
        F.sum("amount").alias("weight")
    )
    sampled = sampling.weighted_sample_per_group(
        candidates, [DEAL_KEY], "product", "weight", size
    )
    return sampled.select(DEAL_KEY, "draw_no", "product", "weight")


def weighted_owner_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign deals to owners, weighted by each owner's current deal count."""
    deals = read_table(spark, data_dir, "deal_register").select(DEAL_KEY, "owner")
    owners = deals.dropna().groupBy(col("owner").alias("assigned_owner")).count()
    return sampling.weighted_assign(deals, DEAL_KEY, owners, "assigned_owner", "count")
