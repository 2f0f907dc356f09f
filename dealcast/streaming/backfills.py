"""Jobs that backfill a stream's tables by replaying historical data in batches.

The stream resumes from its checkpoint for each batch, as a scheduled job would. Files added to its
inbox after the backfill are processed from the same checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from dealcast.concurrency import run_concurrently
from dealcast.models.final import load_win_model, save_models
from dealcast.operators.cleaning import EXPORT_KEY
from dealcast.operators.training import materialize_snapshots, build_training_rows
from dealcast.plans.exports import read_exports
from dealcast.schema import MOVEMENT_EXPORT
from dealcast.sources import files
from dealcast.sources.batches import split_into_range_batches
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.streaming.base import StreamJob
from dealcast.streaming.changes import DealState
from dealcast.streaming.exports import AttachStages, CleanExport
from dealcast.streaming.snapshots import (
    ClosedRevenue,
    GuessedForecast,
    LineStream,
    StageFunnel,
    WinScores,
)
from dealcast.workspace import materialize, repartition_small_input

__all__ = [
    "stream_attach_stages",
    "stream_clean_export",
    "stream_stage_funnel",
    "stream_closed_revenue",
    "stream_guessed_forecast",
    "stream_win_scores",
    "stream_deal_state",
]


class Backfill:
    """Stages batches, keyed by inbox name, for delivery to the inboxes under ``folder``.

    Each batch is delivered with a single move, so a stream never reads a partial batch. Batches
    already delivered by an earlier, interrupted backfill are skipped.
    """

    def __init__(
        self, folder: OutputFolder, **batches_by_inbox: Sequence[DataFrame]
    ) -> None:
        self.folder = folder
        self.outbox = folder.subfolder("outbox")
        self.steps: list[list[str]] = [
            [] for _ in range(max(map(len, batches_by_inbox.values())))
        ]
        pending = {}
        for inbox, batches in batches_by_inbox.items():
            for step, batch_df in enumerate(batches):
                name = f"{inbox}/delivery_{step}"
                if not files.exists(folder.spark, folder.path(name)):
                    self.steps[step].append(name)
                    pending[name] = batch_df
        self.outbox.write_all(
            **{name: repartition_small_input(df) for name, df in pending.items()}
        )

    def run(self, job: StreamJob) -> DataFrame:
        """Deliver the batches in order, run ``job`` after each step, and return its result."""
        for batch_names in self.steps:
            for name in batch_names:
                files.move(job.spark, self.outbox.path(name), self.folder.path(name))
            job.catch_up()
        return job.result()


def _backfill_lines(job: LineStream, data_dir: str) -> DataFrame:
    lines = read_table(job.spark, data_dir, "snapshot_lines")
    batches = [
        df.select(*job.line_schema.names)
        for df in split_into_range_batches(lines, "row_no")
    ]
    return Backfill(job.folder, inbox=batches).run(job)


def stream_attach_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join movement rows to their stages as both exports arrive, in either order."""
    folder = OutputFolder(spark, output)
    columns = ["row_no", *EXPORT_KEY, "product_code", "line_value"]
    movements = read_table(spark, data_dir, "movement_export").select(*columns)
    stages = read_table(spark, data_dir, "stage_export")
    backfill = Backfill(
        folder,
        movement_inbox=split_into_range_batches(movements, "row_no"),
        stage_inbox=split_into_range_batches(stages, F.hash(*stages.columns)),
    )
    inbox_paths = folder.path("movement_inbox"), folder.path("stage_inbox")
    job = AttachStages(
        *inbox_paths, read_table(spark, data_dir, "stage_aliases"), folder, columns
    )
    return backfill.run(job).select(*columns, "stage")


def stream_clean_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the cleaned snapshot table as export lines arrive, reprocessing only affected deals."""
    folder = OutputFolder(spark, output)
    movements, stages = read_exports(spark, data_dir)
    batches = split_into_range_batches(
        movements.select(*MOVEMENT_EXPORT.names), "row_no"
    )
    backfill, materialized_stages = run_concurrently(
        spark,
        lambda: Backfill(folder, inbox=batches),
        lambda: materialize(stages, "stages"),
    )
    return backfill.run(CleanExport(folder.path("inbox"), materialized_stages, folder))


def stream_stage_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update line counts and volume by upload and stage as snapshot files arrive."""
    folder = OutputFolder(spark, output)
    return _backfill_lines(StageFunnel(folder.path("inbox"), folder), data_dir)


def stream_closed_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly won and lost revenue, counting each product's close only once."""
    folder = OutputFolder(spark, output)
    return _backfill_lines(ClosedRevenue(folder.path("inbox"), folder), data_dir)


def stream_guessed_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each upload's stage-weighted quarterly forecast as lines and corrections arrive."""
    folder = OutputFolder(spark, output)
    catalog = read_table(spark, data_dir, "stage_catalog")
    return _backfill_lines(
        GuessedForecast(folder.path("inbox"), catalog, folder), data_dir
    )


def stream_win_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the win model, then score open deals with it as their weekly lines arrive."""
    folder = OutputFolder(spark, output)
    lines = read_table(spark, data_dir, "snapshot_lines")
    catalog = read_table(spark, data_dir, "stage_catalog")
    backfill, _ = run_concurrently(
        spark,
        lambda: Backfill(folder, inbox=split_into_range_batches(lines, "row_no")),
        lambda: save_models(
            build_training_rows(materialize_snapshots(lines), catalog), folder
        ),
    )
    model = load_win_model(folder)
    return backfill.run(
        WinScores(folder.path("inbox"), model, catalog, folder, lines.schema)
    )


def stream_deal_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each deal's current stage from a change feed with late and duplicate events."""
    folder = OutputFolder(spark, output)
    changes = read_table(spark, data_dir, "stage_changes")
    backfill = Backfill(
        folder, inbox=split_into_range_batches(changes, unix_seconds("logged_at"))
    )
    return backfill.run(DealState(folder.path("inbox"), folder))
