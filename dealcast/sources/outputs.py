"""Writers for job outputs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from dealcast.concurrency import map_concurrently
from dealcast.workspace import scratch_path


class OutputFolder:
    """A folder that holds a job's outputs, one subfolder per name.

    A rerun overwrites only those subfolders. If ``root`` is omitted, outputs are written to the
    application's scratch folder and deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested folder for a group of outputs."""
        return OutputFolder(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written tables, keyed by name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


def write_report(report_df: DataFrame, path: str, subject_column: str) -> DataFrame:
    """Overwrite only the partitions for the subjects in ``report_df`` and return the full report.

    Each value of ``subject_column`` has one partition. The partition key is an MD5 hash of the
    value, because not every string is safe to use as a folder name.
    """
    keyed_df = report_df.withColumn("subject_key", md5(subject_column))
    (
        keyed_df.write.option("partitionOverwriteMode", "dynamic")
        .partitionBy("subject_key")
        .parquet(path, mode="overwrite")
    )
    return (
        report_df.sparkSession.read.schema(keyed_df.schema)
        .parquet(path)
        .drop("subject_key")
    )
