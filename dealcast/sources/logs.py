"""Append-only tables whose update cost is proportional to the size of the change.

Each batch is written to its own partition, which becomes visible only once Spark marks it
complete. Readers therefore never see partial batches, and rerunning a batch overwrites only its
own partition. Old batches are never deleted. Each table supports one writer at a time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from dealcast.functions.names import quoted_col
from dealcast.operators.joins import attach, prefilter_by_keys
from dealcast.sources import files
from dealcast.workspace import empty_dataframe

CLUSTERS = 4096

_BATCH = "batch"
_CLUSTER = "_cluster"
_IS_ROW = "_is_row"


def _extend_schema(schema: StructType, columns: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns)])


class BatchLog:
    """An append-only table with the given ``schema``.

    If ``keys`` are given, files are clustered by key hash so that lookups skip unrelated files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id`` and return the stored rows."""
        df = df.select(*map(quoted_col, self.schema.names))
        if self.keys:
            df = df.withColumn(_CLUSTER, self._cluster()).hint("rebalance", _CLUSTER)
        df.write.parquet(f"{self.path}/{_BATCH}={batch_id}", mode="overwrite")
        return self.numbered([batch_id]).drop(_BATCH)

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the IDs of the complete batches earlier than ``before``."""
        return [
            n
            for n in files.list_complete_partitions(self.spark, self.path, _BATCH)
            if n < before
        ]

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read all complete batches earlier than ``before``, optionally filtered to ``keys``."""
        return self.numbered(self.batches(before), keys).drop(_BATCH)

    def numbered(
        self, batch_ids: Sequence[int], keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches with their ``batch`` column, optionally filtered to ``keys``."""
        schema = _extend_schema(self.schema, f"{_CLUSTER} bigint, {_BATCH} bigint")
        if not batch_ids:
            return empty_dataframe(self.spark, schema).drop(_CLUSTER)
        paths = [f"{self.path}/{_BATCH}={batch_id}" for batch_id in batch_ids]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if keys is not None:
            clusters = keys.agg(collect_set(self._cluster())).first()[0]
            pruned = df.filter(
                f"{_CLUSTER} in ({', '.join(map(str, clusters)) or 'null'})"
            )
            candidates = prefilter_by_keys(pruned, keys, self.keys)
            df = attach(candidates, keys.select(*self.keys), self.keys, "left_semi")
        return df.drop(_CLUSTER)

    def _cluster(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(CLUSTERS))


class KeyedLog:
    """A merge-on-read table in which each batch replaces all rows for a set of ``keys``.

    A batch appends tombstones and new rows for those keys to ``changes``, and reads resolve each
    key to its latest batch. ``compact`` writes the merged result to ``bases``, after which reads
    start from that base and older partitions can be archived.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        change_schema = _extend_schema(schema, f"{_IS_ROW} boolean").toNullable()
        self.changes = BatchLog(spark, f"{path}/changes", change_schema, keys)
        self.bases = BatchLog(spark, f"{path}/bases", schema, keys)

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        return max([-1, *self.changes.batches(), *self.bases.batches()]) + 1

    def reset(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new base."""
        self.bases.append(self.next_batch(), df)

    def replace(self, batch_id: int, keys: DataFrame, df: DataFrame) -> None:
        """Replace all existing rows for ``keys`` with their new rows in ``df``."""
        tombstones = keys.select(*self.keys, lit(False).alias(_IS_ROW))
        inserts = df.withColumn(_IS_ROW, lit(True))
        self.changes.append(
            batch_id, inserts.unionByName(tombstones, allowMissingColumns=True)
        )

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state ``before`` a batch, optionally for only ``keys``."""
        base_ids = self.bases.batches(before)[-1:]
        change_ids = [
            n for n in self.changes.batches(before) if n > max(base_ids, default=-1)
        ]
        changes = self.changes.numbered(change_ids, keys)
        tombstones = changes.filter(~col(_IS_ROW))
        latest_batches = tombstones.groupBy(*self.keys).agg(
            F.max(_BATCH).alias("_last")
        )
        all_versions = self.bases.numbered(base_ids, keys).union(
            changes.filter(_IS_ROW).drop(_IS_ROW)
        )
        is_current = isnull("_last") | (col(_BATCH) == col("_last"))
        return (
            attach(all_versions, latest_batches, self.keys)
            .filter(is_current)
            .drop(_BATCH, "_last")
        )

    def compact(self) -> None:
        """Compact all batches into one base. Run periodically, separately from batch writes."""
        last_id = self.next_batch() - 1
        if last_id in self.changes.batches() and last_id not in self.bases.batches():
            self.bases.append(last_id, self.read(before=last_id + 1))
