"""Test byte-level and word-level substring deduplication against a brute-force reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import parcels
from martwright.llm.arrays import mix64
from martwright.llm.recompression import RecompressionMatcher, remove_repeated_passages
from martwright.llm.repeats import BIN_BYTES
from martwright.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from martwright.llm.texts import Texts
from tests.llm.corpus import (
    create_docs_df,
    generate_overlapping_docs,
    generate_words,
    words_of,
)
from tests.support import assert_rows_equal


def find_duplicate_positions(
    rows: list[tuple], tokenize, window_size: int, within_documents: bool
) -> dict[tuple, set[int]]:
    """Map each distinct row to the positions of its tokens (bytes or words) that fall in a duplicate window."""
    seen = set()
    positions_by_row = {row: set() for row in rows}
    for row in sorted(row for row in positions_by_row if None not in row):
        tokens = tuple(tokenize(row[1]))
        seen_in_doc = set()
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen or within_documents and window in seen_in_doc:
                positions_by_row[row].update(range(start, start + window_size))
            seen_in_doc.add(window)
        seen |= seen_in_doc
    return positions_by_row


def generate_long_texts() -> list[tuple]:
    """Generate texts too long to be anchored or compared in a single chunk."""
    words = generate_words(random.Random(2), 70_000)
    return [
        (1, " ".join(words[60_000:])),
        (2, " ".join(words)),
        (3, "na " * 9000),
        (4, "na " * 5000),
    ]


def crowd() -> list[tuple]:
    """Generate skewed data: many documents sharing a short line between random words, plus many exact duplicates."""
    rng = random.Random(3)
    shared_line = generate_words(rng, 17)
    duplicate_text = " ".join(generate_words(rng, 22))
    rows = [
        (i, " ".join(generate_words(rng, 6) + shared_line + generate_words(rng, 6)))
        for i in range(0, 1200, 2)
    ]
    return (
        rows
        + [(i, duplicate_text) for i in range(1, 1200, 2)]
        + [(2000 + i, "na " * 9000) for i in range(3)]
    )


CASES = pytest.mark.parametrize(
    ("rows", "bin_bytes"),
    [
        (generate_overlapping_docs(1) + generate_long_texts(), BIN_BYTES),
        (crowd(), 15_000),
        ([], BIN_BYTES),
    ],
    ids=["odd rows", "crowded bins", "no rows"],
)


@CASES
def test_removes_repeated_bytes(spark, rows, bin_bytes):
    duplicate_positions = find_duplicate_positions(
        rows, str.encode, 100, within_documents=True
    )
    expected = []
    for row in rows:
        data, removed = (row[1] or "").encode(), duplicate_positions[row]
        deduped = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected.append(
            (
                row[0],
                deduped,
                len(data),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                "mine",
            )
        )
    result_df = remove_repeated_bytes(create_docs_df(spark, rows), bin_bytes=bin_bytes)
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "kept", "n_bytes", "n_removed", "size(removed_spans)", "spans"
        ),
        expected,
    )


@CASES
def test_removes_repeated_passages(spark, rows, bin_bytes):
    duplicate_positions = find_duplicate_positions(
        rows, words_of, 13, within_documents=False
    )
    actual = remove_repeated_passages(
        create_docs_df(spark, rows), bin_bytes=bin_bytes
    ).collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    for row in actual:
        words, removed = words_of(row.text), duplicate_positions[row[:2]]
        assert (row.n_words, row.n_removed, row.version) == (
            len(words),
            len(removed),
            "mine",
        )
        assert words_of(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.kept_text == (row.text or "")


def test_distinguishes_different_texts_with_same_doc_id(spark):
    passage = " ".join(generate_words(random.Random(4), 40))
    docs_df = create_docs_df(spark, [(1, passage), (1, f"before {passage}")])
    assert_rows_equal(
        remove_repeated_bytes(docs_df).select("n_removed"), [(0,), (len(passage),)]
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df).select("n_removed"), [(0,), (0,)]
    )


def test_relay_routing_matches_direct_routing(spark, monkeypatch):
    docs_df = create_docs_df(spark, crowd() + generate_overlapping_docs(1))
    direct_df = remove_repeated_passages(docs_df).select("doc_id", "kept_text")
    monkeypatch.setattr(parcels, "MOST_DIRECT_BINS", 1)
    assert_rows_equal(
        remove_repeated_passages(docs_df, bin_bytes=15_000).select(direct_df.columns),
        direct_df,
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 30, b"\xff"]), min_size=1),
    st.integers(1, 50),
)
def test_bucket_pointers_match_sorted_suffix_ranks(parts, depth):
    data = b"".join(parts)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    assert bucket_pointers(Texts.of(pa.array([data])), depth).tolist() == list(
        map(sorted(prefixes).index, prefixes)
    )


@settings(deadline=None)
@given(
    *[
        st.lists(st.integers(1, 4), min_size=min_size, max_size=13)
        for min_size in (0, 13, 0)
    ],
    st.sampled_from([1, 5, 13]),
)
def test_window_anchor_is_independent_of_context(before, window, after, length):
    def compute_anchors(words: list[int]):
        return RecompressionMatcher(13).anchors(
            mix64(np.array(words, np.uint64)), length
        )

    (anchor_id,), (position,) = compute_anchors(window)
    anchor_ids, positions = compute_anchors(before + window + after)
    assert (anchor_ids[len(before)], positions[len(before)]) == (
        anchor_id,
        position + len(before),
    )
