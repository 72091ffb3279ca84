"""Quality filters that compare each text with a reference profile of typical text in the same language.

Each text is summarized by two histograms: one of character classes, and one of the language's most
frequent words plus a bin for all other words. Tables, code, keyword lists and noise have a high
Jensen-Shannon distance from the profile. Short texts are rejected because their histograms are unreliable.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, row_number

from martwright.llm.arrays import (
    first_occurrence_indices,
    offsets_to_sequence_ids,
    factorize_rows,
    segmented_sum,
    window_starts,
)
from martwright.llm.execution import Columns, with_batch_columns, map_batches
from martwright.llm.language_id import select_labelled_texts
from martwright.llm.texts import Texts, Words

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "symbol",
    "other",
)

# Unicode classifies these as punctuation, but they are more typical of markup and code than of prose.
_MARKUP_CHARS = "#%&*/@[\\]_{}"
_COUNTED_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_CANDIDATES_PER_WORD = 3
# Counts are bucketed by distance so that the closest half can be aggregated without another pass.
_DISTANCE_BUCKETS = 50
_COUNT_BATCH_BYTES = 4 << 20


class LanguageProfile(NamedTuple):
    """A language's character class and word histograms. `word_counts` covers `words`, plus a last bin for all others."""

    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    A text needs at least `min_words` words, with at most `max_repeat_percent` percent in repeated trigrams.
    Its distances from the language profile must not exceed the maximums. Distances are first corrected
    for sampling bias, so the same thresholds apply to short and long texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.18
    max_word_distance: float = 0.22


def learn_language_profiles(
    docs: DataFrame, common_words: int = 24
) -> dict[str, LanguageProfile]:
    """Learn a profile for each `lang` from all rows that have a label and a text.

    Junk and keyword stuffing would distort raw totals, so each text is first scored against those totals.
    The final profile uses only the closest half of the language's text.
    """
    texts = select_labelled_texts(docs)
    pooled_bc = docs.sparkSession.sparkContext.broadcast(
        _build_pooled_profiles(texts, _CANDIDATES_PER_WORD * common_words)
    )
    schema = "lang string, ring long, bin long, n long"
    batch_counts = map_batches(
        texts,
        schema,
        lambda batch: _count_by_distance_bucket(pooled_bc.value, batch),
        _COUNT_BATCH_BYTES,
    )
    bucket_counts = (
        batch_counts.groupBy("lang", "ring", "bin").agg(F.sum("n").alias("n")).toArrow()
    )

    profiles = {}
    for lang, pooled in pooled_bc.value.items():
        _, buckets, bins, totals = map(
            np.asarray, bucket_counts.filter(pc.field("lang") == lang).columns
        )
        counts = np.zeros(
            (_DISTANCE_BUCKETS + 1, len(CHARACTER_CLASSES) + len(pooled.word_counts)),
            np.int64,
        )
        counts[buckets, bins] = totals
        cumulative = counts.cumsum(axis=0)
        closest_half = cumulative[
            np.searchsorted(cumulative.sum(axis=1), counts.sum() / 2)
        ]
        class_counts, word_counts = np.split(closest_half, [len(CHARACTER_CLASSES)])
        top_ids = np.argsort(-word_counts[:-1], kind="stable")[:common_words]
        n_other = word_counts.sum() - word_counts[top_ids].sum()
        profiles[lang] = LanguageProfile(
            class_counts,
            [pooled.words[i] for i in top_ids],
            np.append(word_counts[top_ids], n_other),
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag indicating whether each text passes `rules`.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and of code points in them.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in trigrams that occur more than once in the text.
    - `base_failed`: whether the text is too short (including null or empty) or too repetitive.
    - `reference_lang`: the closest language by common-word distribution, regardless of the text's label.
    - `class_distance`, `word_distance`: distances from that language's profile, between 0 and 1.

    Ties go to the first language by name. If `profiles` is empty, the last three columns are null and
    `kept` depends only on `base_failed`.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(profiles.items()))
    )

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        return [
            *_compute_text_stats(texts),
            *_find_nearest_profile(texts, profiles_bc.value),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "reference_lang string, class_distance double, word_distance double"
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_outlier = (col("class_distance") > rules.max_class_distance) | (
        col("word_distance") > rules.max_word_distance
    )
    with_metrics = with_batch_columns(
        docs, [make_valid_utf8("text").alias("text")], schema, compute_metrics
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_outlier.eqNullSafe(True),
        }
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon divergence from `reference`, in bits. The distance is its square root."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    return np.where(
        counts.any(axis=1), _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2, 1.0
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _bias_corrected_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance corrected for sampling bias.

    A sample of size n from a histogram with k bins has an expected divergence of (k - 1) / (8 n ln 2).
    """
    sample_sizes = counts.sum(axis=1)
    bias = (
        (np.count_nonzero(reference) - 1)
        / (8 * np.log(2) * np.maximum(sample_sizes, 1))
        * (sample_sizes > 0)
    )
    return np.sqrt(np.clip(jensen_shannon(counts, reference) - bias, 0, 1))


def _profile_distances(
    class_counts: np.ndarray, word_counts: np.ndarray, profile: LanguageProfile
) -> tuple[np.ndarray, np.ndarray]:
    class_distance = _bias_corrected_distance(class_counts, profile.class_counts)
    return class_distance, _bias_corrected_distance(word_counts, profile.word_counts)


def _find_nearest_profile(
    texts: Texts, profiles: Mapping[str, LanguageProfile]
) -> Columns:
    if not profiles:
        return [[None] * len(texts)] * 3
    class_counts = _count_character_classes(texts)
    count_words = _make_word_counter(texts)
    metrics = []
    for profile in profiles.values():
        word_counts = count_words(profile.words)
        metrics.append(
            [
                jensen_shannon(word_counts, profile.word_counts),
                *_profile_distances(class_counts, word_counts, profile),
            ]
        )
    divergences, *distances = np.swapaxes(metrics, 0, 1)
    nearest = divergences.argmin(axis=0)
    return [
        np.array(list(profiles), object)[nearest],
        *(distance[nearest, np.arange(len(texts))] for distance in distances),
    ]


def _build_pooled_profiles(
    texts: DataFrame, common_words: int
) -> dict[str, LanguageProfile]:
    counts = (
        map_batches(
            texts,
            "lang string, is_word boolean, item string, n long",
            _count_by_language,
            _COUNT_BATCH_BYTES,
        )
        .groupBy("lang", "is_word", "item")
        .agg(F.sum("n").alias("n"))
    )
    # Spark applies the rank limit within each task before the shuffle, so no task receives a language's full vocabulary.
    rank = row_number().over(
        Window.partitionBy("lang", "is_word").orderBy(desc("n"), "item")
    )
    top_items = counts.withColumn("rank", rank).filter(
        col("rank") <= max(common_words, len(CHARACTER_CLASSES) + 1)
    )
    totals, words_by_lang = {}, {}
    for row in sorted(top_items.collect(), key=lambda row: (row.lang, row.rank)):
        if not row.is_word or row.rank <= common_words:
            (words_by_lang if row.is_word else totals).setdefault(row.lang, {})[
                row.item
            ] = row.n
    return {
        lang: LanguageProfile(
            np.array([totals[lang][name] for name in CHARACTER_CLASSES]),
            list(word_counts),
            np.array(
                [
                    *word_counts.values(),
                    totals[lang]["words"] - sum(word_counts.values()),
                ]
            ),
        )
        for lang, word_counts in words_by_lang.items()
    }


def _count_by_language(batch: pa.RecordBatch) -> Columns:
    """Count each word, each character class and the total `words` for every language in the batch."""
    parts = []
    for lang, texts in _group_by_language(batch):
        term_ids, vocabulary = texts.terms().numbered()
        items = pa.concat_arrays(
            [vocabulary, pa.array([*CHARACTER_CLASSES, "words"], pa.large_binary())]
        )
        counts = np.concatenate(
            [
                np.bincount(term_ids),
                _count_character_classes(texts).sum(axis=0),
                [len(term_ids)],
            ]
        )
        is_word = np.arange(len(items)) < len(vocabulary)
        parts.append(
            [pa.repeat(lang, len(items)), pa.array(is_word), items, pa.array(counts)]
        )
    return [pa.concat_arrays(column) for column in zip(*parts, strict=True)]


def _count_by_distance_bucket(
    profiles: Mapping[str, LanguageProfile], batch: pa.RecordBatch
) -> Columns:
    """Sum the batch's character class and word histograms by language and bucketed distance from its profile."""
    languages = []
    entries = [np.empty((3, 0), np.int64)]
    for lang, texts in _group_by_language(batch):
        if profile := profiles.get(lang):
            class_counts = _count_character_classes(texts)
            word_counts = _make_word_counter(texts)(profile.words)
            buckets = (
                np.maximum(*_profile_distances(class_counts, word_counts, profile))
                * _DISTANCE_BUCKETS
            ).astype(np.int64)
            counts = np.zeros(
                (_DISTANCE_BUCKETS + 1, class_counts.shape[1] + word_counts.shape[1]),
                np.int64,
            )
            np.add.at(counts, buckets, np.hstack([class_counts, word_counts]))
            entries.append([*np.nonzero(counts), counts[counts > 0]])
            languages += [lang] * np.count_nonzero(counts)
    return [languages, *np.concatenate(entries, axis=1)]


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Texts]]:
    for lang in batch["lang"].unique():
        yield lang.as_py(), Texts.of(
            batch["text"].filter(pc.equal(batch["lang"], lang))
        )


def _make_word_counter(texts: Texts) -> Callable[[list[str]], np.ndarray]:
    """Return a function that counts the given words in each text, with a last bin for all other words."""
    terms = texts.terms()
    (term_ids, vocabulary), text_ids = terms.numbered(), offsets_to_sequence_ids(
        terms.offsets
    )

    def count_words(words: list[str]) -> np.ndarray:
        bins = (
            pc.index_in(vocabulary, pa.array(words, pa.large_binary()))
            .fill_null(len(words))
            .to_numpy()
        )
        return _histograms(text_ids, bins[term_ids], len(texts), len(words) + 1)

    return count_words


def _histograms(
    text_ids: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(text_ids * n_bins + bins, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def _count_character_classes(texts: Texts) -> np.ndarray:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_ids = np.repeat(np.arange(len(texts)), texts.character_counts())
    return _histograms(
        text_ids,
        _character_class_table().take(code_points),
        len(texts),
        len(CHARACTER_CLASSES),
    )


@cache
def _character_class_table() -> np.ndarray:
    by_category = {
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "Z": "space",
        "P": "punctuation",
        "S": "symbol",
    }
    overrides = {"\t": "space", "\n": "line_break", "\r": "line_break"} | dict.fromkeys(
        _MARKUP_CHARS, "symbol"
    )

    def classify(character: str) -> str:
        category = unicodedata.category(character)
        return overrides.get(character) or (
            "capital" if category == "Lu" else by_category.get(category[0], "other")
        )

    return np.array(
        [
            CHARACTER_CLASSES.index(classify(chr(code)))
            for code in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )


def _compute_text_stats(texts: Texts) -> Columns:
    words = texts.words()
    word_chars = texts.character_counts() - segmented_sum(
        texts.is_space(), texts.offsets
    )
    n_symbols = segmented_sum(
        np.logical_or.reduce([texts.data == symbol for symbol in _COUNTED_SYMBOLS]),
        texts.offsets,
    )
    return [
        words.counts(),
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts, words),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(texts.data == ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    first_indices = first_occurrence_indices(
        factorize_rows(
            np.column_stack(
                [offsets_to_sequence_ids(lines.offsets), lines.numbered()[0]]
            )
        )
    )
    return segmented_sum(
        has_word & (first_indices < np.arange(len(first_indices))), lines.offsets
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.numbered()[0]
    starts = window_starts(words.offsets, _REPEAT_WINDOW)
    text_ids = offsets_to_sequence_ids(words.offsets)[starts].astype(word_ids.dtype)
    ngram_ids = factorize_rows(
        np.column_stack(
            [text_ids, *(word_ids[starts + shift] for shift in range(_REPEAT_WINDOW))]
        )
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segmented_sum(in_repeat, words.offsets)
