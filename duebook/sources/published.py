"""Publish outputs for downstream tools as plain directories at stable paths.

Each output is staged in a sibling ``_history`` directory and renamed into place. The previous
version moves to ``_history`` and is retained until the user expires it. Readers never see partial
or mixed versions, but the path is briefly missing between the two renames.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import filesystem
from duebook.sources.formats import COMPRESSIONS, FORMATS

_MARKER = "_PUBLISHED"


def is_published(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, f"{path}/{_MARKER}")


@contextmanager
def stage_and_publish(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` if the block succeeds."""
    path = path.rstrip("/")
    if filesystem.exists(spark, path) and filesystem.list_names(spark, path):
        if not is_published(spark, path):
            raise FileExistsError(
                f"{path} holds files that were not published by a job"
            )
    parent, name = posixpath.split(path)
    staging_dir = posixpath.join(parent, "_history", name, uuid.uuid4().hex)
    yield staging_dir
    filesystem.publish_text(spark, f"{staging_dir}/{_MARKER}", "")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{staging_dir}-replaced")
    filesystem.rename(spark, staging_dir, path)


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", compression: str = "none"
) -> DataFrame:
    """Publish ``df`` to ``path``, replacing any previous output, and read it back."""
    spark = df.sparkSession
    options = FORMATS[file_format]
    with stage_and_publish(spark, path) as staging_dir:
        df.write.save(
            staging_dir,
            file_format,
            **(options.write_options | COMPRESSIONS[compression]),
        )
    return spark.read.load(path, file_format, df.schema, **options.read_options)
