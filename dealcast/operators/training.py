"""Build the training set from open snapshots of deals whose outcome is known."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnull, when

from dealcast.functions.stages import LOST, WON
from dealcast.operators.lines import filter_status
from dealcast.operators.sampling import group_split
from dealcast.operators.snapshots import estimate_common_products, build_full_snapshots
from dealcast.schema import DEAL_KEY
from dealcast.workspace import materialize


def materialize_snapshots(lines: DataFrame) -> DataFrame:
    """Materialize all snapshots with their timing and product mix for reuse by later steps."""
    return materialize(
        build_full_snapshots(lines, estimate_common_products(lines)), "snapshots"
    )


def filter_scorable_rows(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the open snapshots whose stage is in the catalog, and add its ``stage_probability``."""
    probabilities_df = catalog.select("stage", "stage_probability")
    return filter_status(snapshots, "open").join(probabilities_df, "stage")


def filter_unknown_stage_rows(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the open snapshots whose stage is not in the catalog."""
    return filter_status(snapshots, "open").join(catalog, "stage", "left_anti")


def build_training_rows(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the scorable timed snapshots of resolved deals; ``label`` is 1 if the deal was won."""
    outcome = col("future_stage")
    resolved_df = filter_scorable_rows(snapshots, catalog).filter(
        outcome.isin(WON, LOST)
    )
    return resolved_df.withColumn("label", (outcome == WON).cast("int"))


def split_training_rows(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the training rows with ``is_test`` set on a random 30% of their deals."""
    return group_split(build_training_rows(snapshots, catalog), DEAL_KEY)


def get_won_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return actual won revenue by deal and upload."""
    return filter_status(snapshots, "won").select(DEAL_KEY, "upload_date", "volume")


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present (at most two)."""
    return dict(df.groupBy("label").count().collect())


def with_class_weights(df: DataFrame, label_counts: dict[int, int]) -> DataFrame:
    """Add a ``class_weight`` that gives every label in ``label_counts`` the same total weight."""
    mean_class_size = sum(label_counts.values()) / max(len(label_counts), 1)
    class_size = when(col("label") == 1, label_counts.get(1)).otherwise(
        label_counts.get(0)
    )
    return df.withColumn("class_weight", mean_class_size / class_size)


def find_label_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the training rows in ``current_df`` that are new or whose label or target changed."""
    old_labels_df = previous_df.select(
        "snapshot_id",
        col("label").alias("old_label"),
        col("time_diff_to_close").alias("old_target"),
    )
    is_unchanged = equal_null("label", "old_label") & equal_null(
        "time_diff_to_close", "old_target"
    )
    change_type = when(isnull("old_label"), "insert").otherwise("update")
    return (
        current_df.join(old_labels_df, "snapshot_id", "left")
        .filter(~is_unchanged)
        .select(
            "snapshot_id",
            DEAL_KEY,
            "upload_date",
            change_type.alias("change_type"),
            "old_label",
            "label",
            "old_target",
            "time_diff_to_close",
        )
    )
