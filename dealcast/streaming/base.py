"""Base class and shared helpers for streaming jobs."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealcast.sources.logs import BatchLog, KeyedLog
from dealcast.sources.outputs import OutputFolder


def read_inbox_stream(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox`` or its subfolders."""
    return spark.readStream.schema(schema).parquet(inbox, recursiveFileLookup=True)


def collect_upload_dates(df: DataFrame) -> list[datetime.date]:
    """Return the distinct upload dates in ``df``; low cardinality makes them safe to collect."""
    return df.agg(collect_set("upload_date")).first()[0]


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables in ``folder``, alongside its checkpoint.

    Spark replays an unfinished batch after a restart, so ``apply`` must be idempotent, even if it
    previously processed only part of that batch.
    """

    output_mode = "append"

    def __init__(self, folder: OutputFolder) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._tables: list[KeyedLog] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last batch applied."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="10 minutes"``."""
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", self.folder.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Resume the stream, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def compact(self) -> None:
        """Compact each keyed table's batches into one to keep reads fast."""
        for table in self._tables:
            table.compact()

    def _log(self, name: str, schema: StructType, keys: Sequence[str] = ()) -> BatchLog:
        return BatchLog(self.spark, self.folder.path(name), schema, keys)

    def _table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedLog:
        self._tables.append(KeyedLog(self.spark, self.folder.path(name), schema, keys))
        return self._tables[-1]

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for this batch, overwriting the previous batch's result."""
        return self.folder.write(f"work/{name}", df)
