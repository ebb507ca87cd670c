import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.llm.suffix_sort import rank_suffixes
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_and_check_results,
)

ADDED_COLUMNS = ("n_bytes", "spans", "kept")
BYTE_CHUNKS = st.sampled_from(
    [b"a" * 17, b"ab" * 9, b"a", b"b", b"\x00", b"\x80", b"\xff"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_CHUNKS, min_size=1, max_size=40),
    st.integers(1, 45),
    st.integers(1, 3),
)
def test_suffix_ranks_match_sorted_order(chunks, depth, n_buckets):
    data = b"".join(chunks) + b"a" * depth
    starts = sorted(range(len(data) - depth + 1), key=lambda start: start % n_buckets)
    keys = [(start % n_buckets, data[start : start + depth]) for start in starts]
    bucket_sizes = np.bincount([bucket for bucket, _ in keys])
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts), bucket_sizes, depth
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def brute_force(rows, length):
    seen, expected = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id, text] = (
            len(data),
            [m.span() for m in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return expected


@pytest.mark.parametrize("length, runs_per_lane", [(100, 1024), (100, 12), (21, 1024)])
def test_removal_matches_brute_force(spark, length, runs_per_lane):
    passage = generate_text(1, 60, "cc")
    base_text = generate_text(2, 80)
    rows = [
        (200 - n, f"{generate_text(n, n)} {passage} {generate_text(n + 50, 9)}")
        for n in range(3, 40)
    ]
    rows += [(n, base_text) for n in range(300, 320)]
    rows += [
        (400, f"<{base_text[:99]}>"),
        (401, f"[{base_text[5:105]}]"),
        (-5, passage[:150]),
    ]
    rows += [
        (402, base_text[100:200] + base_text[:100]),
        (403, "a" * 400),
        (404, "é" * 51),
    ]
    rows += [(405, "x" * 60), (406, "x" * 60)]
    rows += [
        (407, "ñ" + base_text[:99]),
        (408, "ı" + base_text[:99]),
        *make_edge_case_rows(5000),
    ]
    expected = brute_force(rows, length)
    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, rows), length, runs_per_lane
    )
    for row in collect_and_check_results(deduplicated_df, rows, *ADDED_COLUMNS):
        assert (row.n_bytes, row.spans, row.kept) == expected[row.doc_id, row.text]


def test_removes_repeated_passage_within_long_document(spark):
    passage = generate_text(7, 60_000)
    row = remove_repeated_passages(
        make_corpus(spark, [(1, f"{passage}|{passage}")])
    ).first()
    assert (row.spans, row.kept) == (
        [(len(passage) + 1, 2 * len(passage) + 1)],
        f"{passage}|".encode(),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_and_check_results(
        remove_repeated_passages(make_corpus(spark, [])), [], *ADDED_COLUMNS
    )
