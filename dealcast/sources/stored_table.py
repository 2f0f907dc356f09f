"""A Parquet table, partitioned by upload date, that is updated in place one batch at a time."""

import datetime
import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from dealcast.functions.names import quoted_col
from dealcast.sources import files
from dealcast.workspace import empty_dataframe

_PARTITION_COLUMN = "upload_date"
_REWRITE_MARKER = "rewriting"

_log = logging.getLogger(__name__)


class UnfinishedWriteError(RuntimeError):
    """Raised when a table may be missing rows because a write is in progress or was interrupted."""


class StoredTable:
    """A plain Parquet table at ``<path>/data`` where a batch overwrites only its date partitions.

    Spark overwrites a partition with a delete followed by a rename, so a failure in between would
    lose data. Affected partitions are therefore copied to ``<path>/backup`` first, and the next
    write restores them if the previous one did not finish. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.data_path = f"{path}/data"
        self._backup_path = f"{path}/backup"
        self._state_path = f"{path}/state"

    def read(self) -> DataFrame:
        """Return the stored rows, or raise if a write is unfinished (see ``recover``)."""
        if self._is_rewriting():
            raise UnfinishedWriteError(
                f"{self.data_path} has an unfinished write; recover it"
            )
        return self._rows(
            [self.data_path] if files.exists(self.spark, self.data_path) else []
        )

    def merge(
        self, batch_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``batch_df`` with existing rows for its dates, apply ``resolve`` and write back.

        ``resolve`` must keep at least one row per date. If it deduplicates, the merge is idempotent.
        """
        self.recover()
        partition_paths = map(
            self._path_of, batch_df.agg(collect_set(_PARTITION_COLUMN)).first()[0]
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        self._rows(existing_paths).write.parquet(self._backup_path, mode="overwrite")
        files.write_text_atomic(self.spark, self._state_path, _REWRITE_MARKER)
        self._overwrite(resolve(self._backup().unionByName(batch_df)))

    def recover(self) -> None:
        """Roll back an unfinished write, if any, by restoring its partitions from the backup."""
        if self._is_rewriting():
            _log.warning("undoing an unfinished write to %s", self.data_path)
            self._overwrite(self._backup())

    def _is_rewriting(self) -> bool:
        return files.read_text(self.spark, self._state_path) == _REWRITE_MARKER

    def _path_of(self, date: datetime.date) -> str:
        return f"{self.data_path}/{_PARTITION_COLUMN}={date}"

    def _rows(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.data_path)
        return reader.parquet(*paths).select(*map(quoted_col, self.schema.names))

    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``, splitting large ones, and clear the rewrite marker."""
        (
            df.hint("rebalance", _PARTITION_COLUMN)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(_PARTITION_COLUMN)
            .parquet(self.data_path, mode="overwrite")
        )
        files.write_text_atomic(self.spark, self._state_path, "")

    def _backup(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._backup_path)
