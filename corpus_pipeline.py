"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last pass their input columns through unchanged, including any extra columns.
An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.corpus import read_corpus_table
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.mixing import mix_sources
from duebook.llm.quality_rules import drop_low_quality
from duebook.llm.sharding import shard_manifest
from duebook.llm.simhash import drop_near_duplicates
from duebook.sources.workspace import eager_shuffle_cleanup, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null texts and texts with no words form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Null texts and texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its ID. Null is treated as its own source."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a unique position in one of eight shards, even duplicates and null texts."""
    return shard_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir), superseding=[docs])
    return docs
