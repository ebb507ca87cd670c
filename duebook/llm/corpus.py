"""Read corpus tables and preserve the caller's columns across an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def stash_columns(docs: DataFrame, **derived: Column) -> DataFrame:
    """Stash the input columns and add the document key, a non-null ``text`` and ``derived``.

    Input columns get positional aliases to avoid collisions with working columns, until
    ``restore_columns`` restores their names. Spark prunes any that are unused.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    working_cols = {
        "doc_id": col("doc_id").cast("long"),
        "text": text,
        "text_hash": xxhash64(text),
        **derived,
    }
    aliases = [f"_input{index}" for index in range(len(docs.columns))]
    return docs.select("*", *working_cols.values()).toDF(*aliases, *working_cols)


def restore_columns(
    rows: DataFrame, docs: DataFrame, /, **results: Column
) -> DataFrame:
    """Select the columns of ``docs`` stashed in ``rows``, followed by the result columns."""
    aliases = {f"_input{index}": name for index, name in enumerate(docs.columns)}
    passthrough = {
        alias: name for alias, name in aliases.items() if name.lower() not in results
    }
    result_cols = [
        value.alias(f"_result{index}") for index, value in enumerate(results.values())
    ]
    # Rename last: inside an array function, an alias from the same select would shadow a column.
    return rows.select(*passthrough, *result_cols).toDF(*passthrough.values(), *results)
