"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_partitions(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the sorted integer values of all complete ``<path>/<column>=<value>`` partitions."""
    fs, pattern = _get_filesystem_and_path(spark, f"{path}/{column}=*/_SUCCESS")
    folders = [
        status.getPath().getParent().getName() for status in fs.globStatus(pattern)
    ]
    return sorted(int(folder.removeprefix(f"{column}=")) for folder in folders)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at ``uri``, as listed by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move the folder at ``path`` to ``target``, which must not exist yet."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary folder created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to ``path``, overwriting any existing file.

    Writes a temporary file and renames it, so an interruption never leaves ``path`` incomplete.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the full contents of the small file at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the text written by ``write_text_atomic``, or None if the file does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/dealcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
