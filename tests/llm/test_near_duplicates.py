"""Tests LSH forest near-duplicate detection against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from martwright.llm.arrays import mix64
from martwright.llm.components import find_connected_components
from martwright.llm.execution import store
from martwright.llm.lsh_forest import LshForest
from martwright.llm.near_duplicates import group_near_duplicates, intersection_sizes
from tests.brute_force import connected_components
from tests.llm.corpus import (
    create_docs_df,
    lowered,
    generate_overlapping_docs,
    generate_words,
    words_of,
)
from tests.support import assert_rows_equal, get_executed_plan


def shingles(text: str | None) -> set[tuple]:
    words = tuple(words_of(lowered(text)))
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def generate_near_duplicates() -> list[tuple]:
    """Generate edited copies around the similarity threshold, plus a near-duplicate chain with disjoint endpoints."""
    rng = random.Random(7)
    base_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 400)
    copies = [
        [word if rng.random() > 0.03 else f"x{rng.random()}" for word in base_words]
        for _ in range(120)
    ]
    copies += [chain_words[start : start + 94] for start in range(0, 300, 10)]
    rng.shuffle(copies)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(copies)]


@pytest.mark.parametrize(
    ("rows", "neighbours"),
    [
        (generate_near_duplicates() + generate_overlapping_docs(8, 20), 3),
        (generate_near_duplicates(), 0),
        ([], 3),
    ],
    ids=["odd rows", "regions alone", "no rows"],
)
def test_near_duplicate_groups_match_brute_force(spark, rows, neighbours):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations(filter(shingle_sets.get, shingle_sets), 2)
    components = connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingle_sets[a] & shingle_sets[b])
            >= 4 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    expected = [
        (
            (
                doc_id,
                len(shingle_sets[doc_id]),
                min(components[doc_id]),
                doc_id == min(components[doc_id]),
            )
            if doc_id in shingle_sets
            else (None, None, None, True)
        )
        for doc_id, _ in rows
    ]
    grouped_df = group_near_duplicates(
        create_docs_df(spark, rows), neighbours=neighbours, block_bytes=50_000
    )
    assert_rows_equal(
        grouped_df.filter("member = 'mine'").select(
            "doc_id", "n_shingles", "component_id", "kept"
        ),
        expected,
    )


def test_different_texts_with_same_id_get_same_result(spark):
    grouped_df = group_near_duplicates(
        create_docs_df(spark, [(1, "a b"), (2, "A b"), (2, "c d e f g h")])
    )
    assert_rows_equal(
        grouped_df.select("doc_id", "n_shingles", "component_id"),
        [(1, 1, 1), (2, 2, 1), (2, 2, 1)],
    )


def test_drop_near_duplicates_does_not_shuffle_retained_texts(spark, like_large_data):
    expected = [(-1, "a b"), (-1, "x"), (3, None), (4, ""), (64, "c"), (None, "a b")]
    deduplicated_df = drop_near_duplicates(
        spark,
        create_docs_df(
            spark, [*expected, (2, "A b"), (2, "y"), (65, "c")]
        ).checkpoint(),
        "",
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_signature_match_rate_and_independence_satisfy_lsh_bounds():
    forest, num_pairs = LshForest(), 2000
    unions = mix64(np.arange(num_pairs * 40, dtype=np.uint64)).reshape(num_pairs, 40)
    offsets = np.arange(num_pairs + 1) * 37
    matches = np.equal(
        *(
            forest.signatures(side.ravel(), offsets)
            for side in (unions[:, :37], unions[:, 3:])
        )
    )
    assert matches.mean() == pytest.approx(0.85, abs=0.003)
    assert matches.sum(axis=1).std() == pytest.approx(
        (400 * 0.85 * 0.15) ** 0.5, rel=0.1
    )
    assert matches.sum(axis=1).min() >= forest.least_agreement(0.85)
    prefixes = matches.reshape(num_pairs, forest.trees, forest.depth)[
        :, :, : forest.region_depth(0.85)
    ]
    assert prefixes.all(axis=2).any(axis=1).all()


def test_connected_components_merge_across_edge_partitions(spark):
    endpoints = np.random.default_rng(1).integers(-300, 300, size=(2, 400))
    expected_components = connected_components(
        endpoints.ravel().tolist(), endpoints.T.tolist()
    )
    edges_df = create_docs_df(
        spark, endpoints.T.tolist(), "one long, other long"
    ).select("one", "other")
    components_df = find_connected_components(edges_df, 400, store, links_per_task=300)
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in expected_components.items()
            if node > min(component)
        ],
    )


def test_intersection_sizes_are_exact_for_large_sets():
    left = (np.arange(10_000), np.array([0, 10_000]))
    right = (np.arange(500, 10_500), np.array([0, 9000, 10_000]))
    assert intersection_sizes(left, right).tolist() == [[9000, 500]]
