"""Tests spaced-seed matching against a brute-force window comparison. The benchmark and documents are synthetic."""

import random
import re
from itertools import combinations

import pytest

from martwright.llm.decontamination import SpacedSeeds, find_overlaps, flag_contaminated
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, lowered, generate_words
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(doc_text: str | None, item_text: str | None) -> bool:
    doc_words, item_words = (
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", lowered(text))
        for text in (doc_text, item_text)
    )
    window_size = min(len(item_words), 13)
    return window_size >= 7 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window_size], item_words[item_start:]
            )
        )
        <= (2 if window_size == 13 else 0)
        for doc_start in range(len(doc_words) - window_size + 1)
        for item_start in range(len(item_words) - window_size + 1)
    )


def test_contamination_flags_match_brute_force(spark):
    rng = random.Random(4)
    long_item, short_item, tiny_item = (
        generate_words(rng, length) for length in (25, 9, 4)
    )
    items = [
        " ".join(long_item),
        " ".join(long_item),
        " ".join(short_item),
        " ".join(tiny_item),
        None,
        "",
    ]
    passages = [
        short_item,
        short_item[:-1],
        [*short_item[:-1], "x"],
        tiny_item,
        long_item[:12],
        long_item[12:],
        [f"{w.upper()}," for w in long_item],
    ]
    for replaced_positions in [
        *combinations(range(13), 2),
        *rng.sample(list(combinations(range(13), 3)), 40),
    ]:
        passages.append(
            [
                "x" if position in replaced_positions else word
                for position, word in enumerate(long_item[5:18])
            ]
        )
    texts = [
        " ".join(generate_words(rng, rng.randrange(3)) + passage)
        for passage in passages
    ] + EDGE_CASE_TEXTS
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, items[0]),
        (-1, "pad " * 99_999 + items[0]),
    ]

    flagged_df = flag_contaminated(
        create_docs_df(spark, rows),
        create_docs_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    expected = [
        (doc_id, doc_id == -1 or any(overlaps(text, item) for item in items), "mine")
        for doc_id, text in rows
    ]
    assert 80 < sum(row[1] for row in expected) < 100
    assert_rows_equal(flagged_df.select("doc_id", "contaminated", "found"), expected)


def test_reports_overlap_position_in_document(spark):
    item_words = [f"w{i}" for i in range(30)]
    text = " ".join(
        [
            "a",
            "b",
            "c",
            *item_words[:9],
            "x",
            *item_words[10:20],
            "y",
            *item_words[21:],
            "d",
        ]
    )
    overlaps_df = find_overlaps(
        create_docs_df(spark, [(1, text)]),
        create_docs_df(spark, [(None, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert_rows_equal(overlaps_df.drop("version"), [(1, None, 3, 33, 1)])


@pytest.mark.parametrize("rows", [[], [(1, "some text " * 20)]])
def test_empty_benchmark_flags_no_documents(spark, rows):
    flagged_df = flag_contaminated(
        create_docs_df(spark, rows), create_docs_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        flagged_df.select("contaminated", "n_items", "longest_overlap"),
        [(False, 0, 0)] * len(rows),
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))
