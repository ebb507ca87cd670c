"""Detect benchmark contamination in training documents by phrase search in a positional index."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from duebook.llm.corpus import (
    DOCUMENT_KEY,
    read_corpus_table,
    restore_columns,
    stash_columns,
)
from duebook.llm.positional_index import (
    TERM_PATTERN,
    build_postings,
    find_phrases,
    terms,
)
from duebook.llm.text import bind
from duebook.operators.keyed import join_lookup, null_safe_join, union_by_name
from duebook.sources.workspace import materialize

WINDOW = 13
MIN_HIT_PERCENT = 5
SLOP = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    slop: int = SLOP,
) -> DataFrame:
    """Search the documents for every benchmark n-gram of ``window`` words.

    Adds ``n_words``; ``n_hit``, the number of words covered by exact matches; ``items``, the
    ``item_id`` values of those matches as sorted strings; ``near_items``, the items that match only
    with words shifted by up to ``slop`` positions; and ``contaminated``, true if ``n_hit`` is
    positive and at least ``min_hit_percent`` percent of ``n_words``.

    An item shorter than ``window`` is a single n-gram. Null texts and texts without words never
    match, on either side. Rows with the same ``item_id`` form one item, and an item with a null id
    counts towards ``n_hit`` but is not listed.
    """
    empty_array = array().cast("array<string>")
    return restore_columns(
        _with_hits(docs, benchmark, window, slop),
        docs,
        n_words=col("n_words"),
        n_hit=col("n_hit"),
        items=coalesce("items", empty_array),
        near_items=coalesce(array_except("all_items", "items"), empty_array),
        contaminated=_is_contaminated(col("n_words"), min_hit_percent),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Filter out the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    rows = _with_hits(docs, benchmark, window, slop=0)
    return restore_columns(
        rows.filter(~_is_contaminated(_word_count(), min_hit_percent)), docs
    )


def _word_count() -> Column:
    return regexp_count("text", lit(TERM_PATTERN)).cast("long")


def _is_contaminated(n_words: Column, min_hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * n_words)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    def to_ngrams(all_terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(all_terms) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(all_terms, start, window))

    item = col("item_id").cast("string").alias("item")
    return (
        benchmark.select(
            item, explode(bind(terms(col("text")), to_ngrams)).alias("terms")
        )
        .filter(size("terms") > 0)
        .distinct()
        .withColumn("phrase_id", xxhash64("terms"))
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    postings = materialize(build_postings(docs))
    ngrams = materialize(_windows(benchmark, window))
    matches = find_phrases(
        postings, ngrams.select("phrase_id", "terms").distinct(), slop
    )

    is_exact = col("distance") == 0
    end = col("start") + col("length")
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = greatest(end - greatest("start", prev_max_end), lit(0))
    coverage = matches.filter(is_exact).select(
        *DOCUMENT_KEY, newly_hit.alias("newly_hit")
    )
    item_hits = null_safe_join(
        matches, ngrams.select("phrase_id", "item"), ["phrase_id"], "inner"
    )
    hits = (
        union_by_name([coverage, item_hits])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set(when(is_exact, col("item")))).alias("items"),
            sort_array(collect_set("item")).alias("all_items"),
        )
    )
    hits = materialize(hits, superseding=[postings, ngrams, matches])
    rows = stash_columns(docs).withColumn("n_words", _word_count())
    return join_lookup(rows, hits, DOCUMENT_KEY).fillna({"n_hit": 0})


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )
