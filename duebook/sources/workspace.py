"""Shared storage for intermediate results that must survive executor loss.

Only directories created by ``materialize`` in this process are ever deleted, either on release or
at process exit.
"""

import atexit
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from duebook.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_cleanup_callbacks: dict[str, Callable[[], bool]] = {}
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar(
    "tables of the current scratch scope"
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or else the session's warehouse.

    On a cluster, a warehouse on the local disk is refused: only one machine would see it.
    """
    if (
        directory := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return directory
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return warehouse


def _new_scratch_path(spark: SparkSession, prefix: str) -> str:
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/duebook-{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared directory."""
    return str(output_dir or _new_scratch_path(spark, "output"))


def materialize(df: DataFrame, superseding: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to shared storage and read it back, to avoid recomputation in loops or on reuse.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Spark accurate size
    statistics for join planning. The DataFrames in ``superseding`` are released after the write.
    """
    spark = df.sparkSession
    path = _new_scratch_path(spark, "step")
    df.write.parquet(path)
    _cleanup_callbacks[path] = filesystem.make_cleanup_callback(spark, path)
    release(*superseding)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    _scoped_tables.get([]).append(materialized)
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _cleanup_callbacks.pop(path)()


@atexit.register
def _release_all() -> None:
    with suppress(Py4JError, OSError):
        while _cleanup_callbacks:
            _cleanup_callbacks.popitem()[1]()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    tables = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when each query ends instead of waiting for GC."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
