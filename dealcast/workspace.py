"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from statistics import median_low

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SMALL_FILE_BYTES = 8 * 2**20

_lock = threading.RLock()
_scratch_roots: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="dealcast-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder.

    The folder is created under the shared folder on first use and deleted when the application ends.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = files.create_temp_folder(
                spark, shared_folder(spark)
            )
    return f"{_scratch_roots[app_id]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Use this when several steps read different columns of the same result. It also gives Spark
    accurate size statistics for deciding whether to broadcast the table.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning and ordering."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """A reliable checkpoint for iterative state that deletes the previous checkpoint's files.

    Spark would otherwise keep them until garbage collection runs on the driver.
    """

    def __init__(self, spark: SparkSession) -> None:
        shared_folder(spark)
        self._spark, self._written = spark, None

    def replace(self, state: RDD) -> RDD:
        """Checkpoint and unpersist a cached ``state``, invalidating the previously returned RDD."""
        checkpointed_rdd = state.mapPartitions(iter, preservesPartitioning=True)
        checkpointed_rdd.checkpoint()
        checkpointed_rdd.count()
        state.unpersist()
        self.discard()
        self._written = checkpointed_rdd.getCheckpointFile()
        return checkpointed_rdd

    def discard(self) -> None:
        """Delete the checkpoint files from the last ``replace`` call, if any."""
        if self._written:
            files.remove(self._spark, self._written)
            self._written = None


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is read from only a few small files.

    Larger inputs already have enough partitions and are returned unchanged.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    input_files = df.inputFiles()
    is_small_input = 0 < len(input_files) < parallelism and all(
        files.size(spark, path) < _SMALL_FILE_BYTES for path in input_files
    )
    return df.repartition(parallelism) if is_small_input else df


def estimate_cache_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory of all executors, in bytes.

    Spark's memory status also lists the driver, which runs tasks only in local mode.
    """
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    )
    capacities = [memory_statuses.apply(i)._1() for i in range(memory_statuses.size())]
    return median_low(capacities) * max(len(capacities) - 1, 1)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)
