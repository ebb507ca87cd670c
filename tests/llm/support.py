"""Test helpers for building small corpora of synthetic text."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from duebook.operators.bounded import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "th he in er an re on at".split(),
    "bb": "sch ung keit ö ü zu ver pf".split(),
    "cc": "ción os ñ ar ll ja mi que".split(),
}
# Names that collide with the operators' intermediate or output columns, or need escaping.
CONFLICTING_COLUMNS = (
    "text_hash _input0 _input1 _slice _key _right_doc_id key line lane doomed verdict point tie"
    " leaves cut number draw copy repeat first term position word spans size shard score kept"
    " n_words fingerprint a.b"
).split()
_PASSTHROUGH_VALUE = "passenger"


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f"),
        (9004, "one"),
        (9005, "ÉCOLE İß 𝒳 \x00 a b c"),
        (9006, generate_text(9006, long_words)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9008, 60)),
        (None, generate_text(9009, 60)),
        (None, None),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus from null-padded ``doc_id, text, lang, source`` rows, plus conflicting columns."""
    padded = [
        (*row, None, None)[:4] + (len(row[1]) if row[1] else None,) for row in rows
    ]
    docs = create_small_dataframe(spark, padded, SCHEMA).repartition(3)
    return docs.select(
        "*", *(lit(_PASSTHROUGH_VALUE).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_results(
    result: DataFrame, input_rows: Sequence[Sequence], *added_columns: str
) -> list[Row]:
    """Collect ``result`` and assert it has every input row and column, plus ``added_columns``."""
    input_columns = [
        field.split()[0] for field in SCHEMA.split(", ")
    ] + CONFLICTING_COLUMNS
    assert result.columns == [
        name for name in input_columns if name not in added_columns
    ] + list(added_columns)
    output_rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in output_rows) == Counter(
        row[:2] for row in input_rows
    )
    assert all(
        row[name] == _PASSTHROUGH_VALUE
        for row in output_rows
        for name in set(CONFLICTING_COLUMNS) - set(added_columns)
    )
    return output_rows


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
