import re
from collections import Counter

from duebook.llm.decontamination import drop_contaminated, find_contamination
from duebook.llm.positional_index import build_postings, find_phrases, terms
from duebook.operators.bounded import create_small_dataframe
from tests.llm.support import (
    make_corpus,
    lower,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)
from tests.support import capture_job_metrics, get_peak_task_memory_mb, collect_tuples

ADDED_COLUMNS = ("n_words", "n_hit", "items", "near_items", "contaminated")
QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 13)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (2, ANSWER),
    (2, "Red, green; blue!"),
    (3, "la " * 14),
    (4, "ÉCOLE"),
    (5, None),
    (6, "?!"),
    (7, "words that no document has"),
    (None, "nameless item"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(
        spark, [(*item, 0) for item in items], "item_id long, text string, terms int"
    )


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(text):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[n : n + ngram_size]) for n in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_matches_brute_force(spark):
    texts = [
        f"{generate_text(3, 40)} {QUESTION.upper().replace(' ', ', ')}.",
        f"{generate_text(1, 12)} {generate_text(4, 20)}",
        f"{generate_text(1, 15)} red green blue {ANSWER}\n{ANSWER}",
        f"{generate_text(5, 247)} {ANSWER}",
        f"{generate_text(5, 248)} {ANSWER}",
        "la " * 2000,
        "école, a nameless item",
        "red green",
        "blue",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, ANSWER), *make_edge_case_rows()]
    docs = make_corpus(spark, rows)
    for row in collect_and_check_results(
        find_contamination(docs, benchmark(spark)), rows, *ADDED_COLUMNS
    ):
        assert (row.n_words, row.n_hit, row.items, row.contaminated) == brute_force(
            row.text
        )
    clean_rows = [row for row in rows if not brute_force(row[1])[-1]]
    collect_and_check_results(drop_contaminated(docs, benchmark(spark)), clean_rows)


def test_build_postings_uses_bounded_memory_and_no_shuffle(spark, tmp_path):
    text_expr = "repeat(concat('one two three w', id, ' '), 250) AS text"
    docs = spark.range(500, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    with capture_job_metrics(spark) as metrics:
        build_postings(docs).write.parquet(f"{tmp_path}/postings")
    assert metrics.rows_written == 500_000
    assert metrics.rows_shuffled == 0
    assert get_peak_task_memory_mb(spark, metrics) < 5


def test_build_postings_emits_one_posting_per_token(spark):
    rows = make_edge_case_rows(long_words=300)
    token_rows = [
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(tokenize(text))
    ]
    expected = create_small_dataframe(
        spark, token_rows, "doc_id long, position int, word string"
    )
    expected = expected.select("doc_id", "position", terms(expected.word)[0])
    postings = build_postings(make_corpus(spark, rows)).select(
        "doc_id", "position", "term"
    )
    assert Counter(collect_tuples(postings)) == Counter(collect_tuples(expected))


def test_proximity_matches_include_distance(spark):
    texts = [
        "a b c d",
        "a b x c d",
        "a b x x c d",
        "a b x x x c d",
        "b a c d",
        "a b c",
        "b c d d",
    ]
    postings = build_postings(make_corpus(spark, enumerate(texts)))
    phrase = create_small_dataframe(
        spark, [(1, "a b c d")], "phrase_id long, text string"
    )
    matches = find_phrases(
        postings, phrase.withColumn("terms", terms(phrase.text)), slop=2
    )
    assert {row.doc_id: row.distance for row in matches.collect()} == {
        0: 0,
        1: 1,
        2: 2,
        4: 2,
    }


def test_edited_passage_is_near_match_but_not_contaminated(spark):
    edited = ANSWER.replace(" ", " inserted ", 1)
    result = find_contamination(
        make_corpus(spark, [(1, edited)]), benchmark(spark)
    ).first()
    assert result[-4:] == (0, [], ["2"], False)


def test_handles_empty_corpus_or_benchmark(spark):
    assert not collect_and_check_results(
        find_contamination(make_corpus(spark, []), benchmark(spark)), [], *ADDED_COLUMNS
    )
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
