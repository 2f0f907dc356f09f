"""Jobs that evaluate the sales team's own estimates, the baseline that a model has to beat."""

from pyspark.sql import DataFrame, SparkSession

from dealcast.operators import metrics
from dealcast.operators.backtest import backtest_summary, backtest_baseline
from dealcast.operators.funnel import stage_calibration
from dealcast.operators.snapshots import build_timed_snapshots
from dealcast.operators.training import build_training_rows, get_won_snapshots
from dealcast.schema import DEAL_KEY
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.workspace import materialize

__all__ = [
    "baseline_report",
    "stage_guess_backtest",
    "guess_backtest_by_owner",
    "stage_guess_calibration",
]

_ERROR_METRICS = ("monthly_mae", "quarterly_mae")
_REVENUE_COLUMNS = (DEAL_KEY, "upload_date", "expected_closing", "volume")


def _materialize_timed_snapshots(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the timed snapshots, keeping only the stage, the outcome and ``columns``."""
    snapshots = build_timed_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    return materialize(snapshots.select("stage", "future_stage", *columns), "snapshots")


def _backtest_baseline(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    snapshots = _materialize_timed_snapshots(spark, data_dir, *_REVENUE_COLUMNS, *by)
    training_df = build_training_rows(
        snapshots, read_table(spark, data_dir, "stage_catalog")
    )
    return backtest_baseline(training_df, get_won_snapshots(snapshots), by)


def baseline_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate stage probabilities as a classifier and close estimates as close-time predictions."""
    snapshots = _materialize_timed_snapshots(
        spark, data_dir, "expected_closing", "time_diff_to_close"
    )
    training_df = build_training_rows(
        snapshots, read_table(spark, data_dir, "stage_catalog")
    )
    return OutputFolder(spark, output).write(
        "baseline", metrics.baseline_report(training_df)
    )


def stage_guess_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the stage-weighted forecast against actual won revenue for each upload.

    Writes the per-upload ``errors`` and their averages, ``mean_errors``.
    """
    output_folder = OutputFolder(spark, output)
    errors_df = _backtest_baseline(spark, data_dir, [])
    saved_df = output_folder.write(
        "errors", errors_df.select("upload_date", "months", "quarters", *_ERROR_METRICS)
    )
    output_folder.write("mean_errors", backtest_summary(saved_df, [], _ERROR_METRICS))
    return saved_df


def guess_backtest_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and direction of the stage-weighted forecast error for each owner."""
    column_renames = {"total_guessed": "mean_guessed", "total_actual": "mean_actual"}
    errors_df = _backtest_baseline(spark, data_dir, ["owner"])
    return backtest_summary(
        errors_df, ["owner"], [*_ERROR_METRICS, *column_renames]
    ).withColumnsRenamed(column_renames)


def stage_guess_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's assumed win probability and days to close with actual outcomes."""
    catalog = read_table(spark, data_dir, "stage_catalog")
    snapshots = _materialize_timed_snapshots(
        spark, data_dir, DEAL_KEY, "expected_closing", "days_to_close"
    )
    return stage_calibration(build_training_rows(snapshots, catalog), catalog)
