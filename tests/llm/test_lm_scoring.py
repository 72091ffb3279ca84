"""Tests the distributed backoff automaton against the reference smoothing formula. All texts are synthetic."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import parcels
from martwright.llm.backoff_automaton import Smoothing
from martwright.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    create_docs_df,
    lowered,
    generate_overlapping_docs,
    words_of,
)
from tests.support import assert_rows_equal

END = None


class ReferenceLanguageModel:
    """N-gram model that stores counts in a dictionary and computes smoothed probabilities recursively."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter()
        self.followed = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
                self.followed.update(ngram[start:-1] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END, *words_of(lowered(text)), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        context_count = self.followed[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + len(self.vocabulary) + 1)
        prior = Smoothing.strength * max(context_count, 1) ** Smoothing.growth
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        unigrams = [ngram[-1:] for ngram in ngrams]
        log_probs = (
            sum(log10(self.chance(ngram)) for ngram in sequence)
            for sequence in (unigrams, ngrams)
        )
        return (
            len(ngrams),
            sum(unigram in self.counts for unigram in unigrams),
            *log_probs,
            self.followed[()],
        )


@pytest.mark.parametrize(("order", "direct_bins"), [(1, 1000), (4, 1000), (2, 1)])
def test_scores_match_reference_model_regardless_of_partitioning(
    spark, monkeypatch, order, direct_bins
):
    monkeypatch.setattr(parcels, "MOST_DIRECT_BINS", direct_bins)
    rows = generate_overlapping_docs(6, 30)
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if (doc_id or 0) > 0], order
    )
    scored_df = score_documents(
        create_docs_df(spark, rows),
        col("doc_id") > 0,
        order,
        block_bytes=900,
        shard_tokens=500,
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, (doc_id or 0) > 0, *model.scores(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    assert_rows_equal(
        score_documents(create_docs_df(spark, rows), lit(False)),
        [(1, False, 1, 0, 0.0, 0.0, 0)] * len(rows),
    )


@pytest.mark.parametrize(
    "history", [(END,), ("la", "la"), ("ka", "unknown"), ("tick", "tock")]
)
def test_reference_probabilities_sum_to_one_for_any_history(history):
    model = ReferenceLanguageModel(
        [text for _, text in generate_overlapping_docs(6, 30)], order=3
    )
    assert sum(
        model.chance((*history, token)) for token in [*model.vocabulary, "unknown"]
    ) == pytest.approx(1)
