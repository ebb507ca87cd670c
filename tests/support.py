"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duebook import schema
from duebook.sources import filesystem
from duebook.sources.tables import conform_to_schema

INPUT_TABLES = (
    schema.DIM_VENDOR,
    schema.FACT_INVOICE,
    schema.FACT_SLO_LOG,
    schema.BUDGET_LINES,
    schema.CASH_LINES,
    *schema.FEEDS,
    schema.INVOICE_CHANGES,
    schema.VENDOR_CHANGES,
)

_TEXT_PARSERS = {
    schema.DATE: date.fromisoformat,
    schema.TIMESTAMP: datetime.fromisoformat,
    schema.AMOUNT: Decimal,
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(table: schema.Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows.

    Missing columns are null. Dates, timestamps and amounts may be given as strings.
    """

    def parse_value(field, value):
        needs_parsing = isinstance(value, str | int) and field.type in _TEXT_PARSERS
        return _TEXT_PARSERS[field.type](value) if needs_parsing else value

    records = [
        {f.name: parse_value(f, row.get(f.name)) for f in table.supplied}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.source_schema))


def create_df(
    spark: SparkSession, table: schema.Table, rows: Iterable[Mapping]
) -> DataFrame:
    return conform_to_schema(
        spark.createDataFrame(create_arrow_table(table, rows), table.source_schema),
        table,
    )


def write_tables(
    data_dir: Path, tables: Mapping[schema.Table, Iterable[Mapping]]
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table: schema.Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def format_rows(df: DataFrame) -> list[str]:
    """Format each row as a space-separated string, preserving row order, with ``-`` for null."""
    return [" ".join("-" if v is None else str(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb(data_dir, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    description = run_duckdb(data_dir, f"DESCRIBE {sql}")
    duckdb_types = [(name, dtype.lower()) for name, dtype, *_ in description]
    expected_types = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert df.dtypes == expected_types, f"{df.dtypes} != {expected_types}"
    assert_same_rows(collect_tuples(df), run_duckdb(data_dir, sql))


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def expect_failure_before_commit(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after the table's files are written but before the commit."""
    original_publish = filesystem.publish_text

    def publish_or_fail(spark, path, text):
        if f"/{table_name}/_commits/" in path or f"/_history/{table_name}/" in path:
            raise OSError("simulated stop")
        original_publish(spark, path, text)

    with mock.patch.object(filesystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def capture_job_metrics(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture the block's Spark job count, stages, and rows read, written and shuffled.

    The yielded namespace is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.jobs = len(job_ids)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.stages = stages


def get_peak_task_memory_mb(spark: SparkSession, job_metrics: SimpleNamespace) -> float:
    """Return the peak execution memory, in MB, of any task in a ``capture_job_metrics`` block.

    Execution memory covers sorts, joins and aggregations.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = 0
    for stage in job_metrics.stages:
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for task_metrics in (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ):
            if task_metrics.isDefined():
                peak_bytes = max(peak_bytes, task_metrics.get().peakExecutionMemory())
    return peak_bytes / 1e6


def generate_rows(
    spark: SparkSession, table: schema.Table, count: int, **values: str
) -> DataFrame:
    """Generate ``count`` rows in a single partition, keyed by the sequential ``id``.

    ``values`` maps column names to SQL expressions over ``id``.
    """
    columns = (
        f"{value} AS {name}" for name, value in ({table.key: "id"} | values).items()
    )
    return conform_to_schema(
        spark.range(count, numPartitions=1).selectExpr(*columns), table
    )


def get_physical_plan(df: DataFrame) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)
