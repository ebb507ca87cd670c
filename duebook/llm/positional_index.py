"""A positional inverted index with phrase and proximity search, using Spark built-in functions.

The index is partitioned by document, so building it needs no shuffle and even the most frequent
word's posting list is spread across all partitions. Posting lists are fetched by joining on the
term, which requires no ordering, so tasks stream postings out without buffering them for a sort. A
term is the 64-bit hash of an ASCII-lowercased word.

A search derives candidate start positions from the postings of each phrase's rarest term by
subtracting that term's offset in the phrase. Candidates are intersected with the posting list of
the second-rarest term, and the few that remain are checked against all other terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from duebook.llm.corpus import DOCUMENT_KEY, stash_columns
from duebook.llm.text import ascii_lower, build_token_pattern, words
from duebook.operators.keyed import join_lookup
from duebook.sources.workspace import materialize

# Words are runs of letters, digits and non-ASCII characters.
TERM_PATTERN = build_token_pattern(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
MAX_BROADCAST_ROWS = 1 << 20
_MAX_BITMAP_WORDS = 1 << 20
_BLOCK_WORDS = 64
_MATCH_KEY = [*DOCUMENT_KEY, "phrase_id", "start"]


def terms(text: Column) -> Column:
    return transform(words(text, TERM_PATTERN), _hash_term)


def _hash_term(word: Column) -> Column:
    return xxhash64(ascii_lower(word))


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one row per word occurrence: ``term``, the document key and ``position``.

    Persist the result before searching it.
    """
    exploded_words = posexplode(words(col("text"), TERM_PATTERN)).alias(
        "position", "word"
    )
    return (
        stash_columns(docs)
        .select(*DOCUMENT_KEY, exploded_words)
        .select(_hash_term(col("word")).alias("term"), *DOCUMENT_KEY, "position")
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, which has a unique ``phrase_id`` and a ``terms`` array.

    Returns the document key, ``phrase_id``, the implied ``start`` word position, the phrase
    ``length`` and a ``distance``. Distance 0 is an exact match. Otherwise every term is within
    ``distance`` words (at most ``slop``) of its expected position relative to the rarest term.
    """
    plans = _order_terms_by_frequency(postings, phrases)
    plan = col("plan")
    rarest_terms = plans.select(
        "phrase_id", plan[0].alias("lead"), get(plan, 1).alias("second")
    )
    lead_matches = postings.join(
        _broadcast_if_small(rarest_terms), col("term") == col("lead.term")
    ).select(
        *DOCUMENT_KEY,
        "phrase_id",
        (col("position") - col("lead.offset")).alias("start"),
        coalesce("second", "lead").alias("wanted"),
    )
    second_terms = rarest_terms.select(coalesce("second.term", "lead.term"))
    pair_matches = _intersect_postings(
        lead_matches, _postings_for_terms(postings, second_terms), slop, "left_semi"
    )
    candidates = materialize(pair_matches.select(*_MATCH_KEY).distinct())

    query_postings = _postings_for_terms(postings, plans.select(explode(plan.term)))
    candidate_terms = join_lookup(candidates, plans, ["phrase_id"]).select(
        *_MATCH_KEY, size(plan).alias("length"), explode(plan).alias("wanted")
    )
    matches = (
        _intersect_postings(
            candidate_terms,
            _prefilter_postings(query_postings, candidates),
            slop,
            "inner",
        )
        .groupBy(*_MATCH_KEY, "length", "wanted.offset")
        .agg(F.min(F.abs(col("position") - col("expected"))).alias("distance"))
        .groupBy(*_MATCH_KEY, "length")
        .agg(count("*").alias("found"), F.max("distance").alias("distance"))
        .filter("found = length")
    )
    return materialize(matches.drop("found"), superseding=[plans, candidates])


def _order_terms_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Build each phrase's ``plan``: its terms and their offsets, by ascending posting count."""
    phrase_terms = phrases.select(
        "phrase_id", posexplode("terms").alias("offset", "term")
    )
    frequencies = (
        _postings_for_terms(postings, phrase_terms.select("term"))
        .groupBy("term")
        .count()
    )
    sorted_terms = sort_array(collect_list(struct("count", "offset", "term")))
    return materialize(
        join_lookup(phrase_terms, frequencies, ["term"])
        .groupBy("phrase_id")
        .agg(sorted_terms.alias("plan"))
        # A term with no postings has a null count and sorts first; its phrase cannot match.
        .filter(col("plan")[0]["count"].isNotNull())
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join candidates to postings of their ``wanted`` term within ``slop`` of ``expected``.

    The join key includes a position block, which avoids a quadratic join when a word repeats
    throughout a document. A posting is also replicated to neighboring blocks within ``slop`` of it.
    """
    position = col("position")
    expected = col("start") + col("wanted.offset")
    blocks = sequence(
        *(floor((position + shift) / _BLOCK_WORDS) for shift in (-slop, slop))
    )
    block_postings = postings.select(*DOCUMENT_KEY, "term", "position", explode(blocks))
    conditions = [
        col("doc_id").eqNullSafe(col("listed_id")),
        col("text_hash") == col("listed_hash"),
        col("wanted.term") == col("term"),
        floor(expected / _BLOCK_WORDS) == col("block"),
        F.abs(position - expected) <= slop,
    ]
    block_postings = block_postings.toDF(
        "listed_id", "listed_hash", "term", "position", "block"
    )
    return candidates.join(block_postings, conditions, how).withColumn(
        "expected", expected
    )


def _postings_for_terms(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    distinct_terms = _broadcast_if_small(query_terms.toDF("term").distinct())
    return postings.join(distinct_terms, "term", "left_semi")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop most postings of non-candidate documents before the shuffle.

    Broadcasts a bitmap of at most ``_MAX_BITMAP_WORDS`` 64-bit words. The false positive rate rises
    as the bitmap fills, which slows the search but never loses a match.
    """
    word_index = pmod(shiftright("text_hash", 6), lit(_MAX_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(text_hash & 63))")
    bitmap = candidates.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return postings.join(broadcast(bitmap), is_set, "left_semi")
