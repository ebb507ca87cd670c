"""Read and write the tables in a data directory. Types are always declared, never inferred."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    inline,
    isnull,
    json_object_keys,
    lit,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from duebook.schema import DIM_VENDOR, FACT_INVOICE, FACT_SLO_LOG, TEXT, Table
from duebook.sources import filesystem
from duebook.sources.formats import FORMATS
from duebook.sources.published import is_published
from duebook.sources.versioned import VersionedTable, store
from duebook.sources.workspace import resolve_output_dir


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table's columns, types and column order.

    Missing columns take their defaults, while explicit nulls are preserved. Computed columns are
    always recomputed.
    """
    input_columns = set(df.columns)
    projection = [
        (col(field.name) if field.name in input_columns else lit(field.default))
        .cast(field.type)
        .alias(field.name)
        for field in table.supplied
    ]
    return _with_computed_columns(df.select(*projection), table)


def _with_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    computed = {
        field.name: field.computed() for field in table.fields if field.computed
    }
    return df.withColumns(computed).select(*table.columns) if computed else df


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a job's output table at ``<data_dir>/<name>``, falling back to ``<name>.<format>``.

    This lets one job's output directory be the next job's input. Columns missing from the files
    and fields missing from a JSON record take their defaults; explicit nulls are preserved.
    """
    versioned_table = VersionedTable(spark, f"{data_dir}/{table.name}")
    if version := versioned_table.head():
        return versioned_table.read(version)
    if is_published(spark, versioned_table.path):
        return _read_files(spark, versioned_table.path, "parquet", table)
    for file_format in FORMATS:
        if filesystem.exists(spark, path := f"{versioned_table.path}.{file_format}"):
            return _read_files(spark, path, file_format, table)
    raise FileNotFoundError(f"{data_dir} has no table {table.name}")


def _read_files(
    spark: SparkSession, path: str, file_format: str, table: Table
) -> DataFrame:
    options = FORMATS[file_format].read_options
    schema = table.source_schema
    defaults = {
        field.name: field.default
        for field in table.supplied
        if field.default is not None
    }
    df = spark.read.load(path, file_format, schema, **options)
    if not defaults or not (files := df._jdf.inputFiles()):
        return _with_computed_columns(df, table)
    if file_format == "parquet":
        if set(defaults) <= set(
            filesystem.read_parquet_column_names(spark, unquote(files[0]))
        ):
            return _with_computed_columns(df, table)

    if file_format == "json":
        lines = spark.read.text(path).filter(trim("value") != "")
        parsed = inline(array(from_json("value", schema, options)))
        df = lines.select(parsed, json_object_keys("value").alias("_given"))
        for name, default in defaults.items():
            value_if_present = when(array_contains("_given", name), col(name))
            df = df.withColumn(name, value_if_present.otherwise(default))
        return conform_to_schema(df, table)

    file_columns = spark.read.load(
        path, file_format, mergeSchema=True, **options
    ).columns
    file_columns = [name.lower() for name in file_columns]
    if missing := [
        f.name for f in table.supplied if f.required and f.name not in file_columns
    ]:
        raise ValueError(f"{path} lacks the required columns {missing}")
    fields = [
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in file_columns
    ]
    return conform_to_schema(
        spark.read.load(path, file_format, StructType(fields), **options), table
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_tables_as_dict(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def write_table(
    df: DataFrame, output_dir: str, table: Table, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` with the table's schema, including computed columns, and read it back."""
    return store(
        conform_to_schema(df, table), f"{output_dir}/{table.name}", partition_by
    )


def fingerprints(*dfs: DataFrame) -> list[str]:
    """Return an order-independent checksum per DataFrame, so a resumed job can verify its input."""

    def hash_rows(index: int, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        return df.select(
            lit(index).alias("table"), row_hash.cast("decimal(20,0)").alias("n")
        )

    hashes = reduce(DataFrame.union, starmap(hash_rows, enumerate(dfs)))
    checksums = dict(hashes.groupBy("table").agg(F.sum("n")).collect())
    return [str(checksums.get(index, 0)) for index in range(len(dfs))]


def run_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor table with its declared schema."""
    return read_table(spark, data_dir, DIM_VENDOR)


def run_fact_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice table with its declared schema."""
    return read_table(spark, data_dir, FACT_INVOICE)


def run_fact_slo_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the approval log with its declared schema and SLO compliance flag."""
    return read_table(spark, data_dir, FACT_SLO_LOG)


def run_store_slo_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the approval log partitioned by SLO compliance, so breach reports prune partitions."""
    slo_log = read_table(spark, data_dir, FACT_SLO_LOG)
    return write_table(
        slo_log, resolve_output_dir(spark, output_dir), FACT_SLO_LOG, ["slo_met"]
    )
