"""File operations for tables, using the Hadoop FileSystem API to support any storage scheme."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _open(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _open(spark, path)
    if exists(spark, new_path) or not fs.rename(hadoop_path, _open(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names directly from a Parquet file's footer to avoid triggering a Spark job."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), _open(spark, path)[1])
    return [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]


def make_cleanup_callback(spark: SparkSession, path: str) -> Callable[[], bool]:
    """Return a callback that recursively deletes a directory, even after the session has stopped.

    Use only for directories that the caller created during the current run.
    """
    fs, hadoop_path = _open(spark, path)
    return lambda: fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _open(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job at the same time")
