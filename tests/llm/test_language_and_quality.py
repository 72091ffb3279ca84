"""Tests language identification and quality rules. All languages and texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm.language_id import identify_languages, learn_dictionaries
from martwright.llm.quality import (
    assess_quality,
    jensen_shannon,
    learn_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_overlapping_docs,
    generate_words,
    words_of,
)
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"north": "kar lom mik nes sur tal", "south": "bué dia fão gui jou vez"}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[lang]))


@pytest.fixture
def labelled(spark):
    rows = [
        (doc_id, generate_text(lang, 300, doc_id), lang)
        for doc_id in range(1, 20)
        for lang in SYLLABLES
    ]
    return create_docs_df(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "north"),
            (0, "no label", None),
            (0, " ", "mute"),
        ],
        LABELLED_SCHEMA,
    )


def base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_identifies_known_languages_and_rejects_unrecognized_text(spark, labelled):
    expected = [
        (generate_text("north", 12), "north", False),
        (generate_text("south", 40).upper(), "south", False),
        (
            generate_text("north", 2000) + " " + generate_text("south", 30_000),
            "south",
            False,
        ),
        ("漢字だけの文", "north", True),
        *[(text, "und", True) for text in (None, None, "", "12 + 3 📦")],
    ]
    dictionaries = learn_dictionaries(labelled)
    assert list(dictionaries) == ["north", "south"]
    predictions = identify_languages(
        create_docs_df(spark, [(None, row[0]) for row in expected]), dictionaries
    ).collect()
    assert_rows_equal(
        [(row.text, row.lang_pred, row.rejected) for row in predictions], expected
    )
    assert all(
        row.score == 0 if row.rejected else 0.1 < row.score < 1 for row in predictions
    )


def test_empty_training_set_gives_undetermined_language_and_applies_only_base_rules(
    spark,
):
    empty_df = create_docs_df(spark, [], LABELLED_SCHEMA)
    docs_df = create_docs_df(spark, [(1, generate_text("north", 80))])
    predictions_df = identify_languages(docs_df, learn_dictionaries(empty_df))
    assert_rows_equal(
        predictions_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )
    assert_rows_equal(
        assess_quality(docs_df, learn_language_profiles(empty_df)).select(
            "word_distance", "kept"
        ),
        [(None, True)],
    )
    assert not assess_quality(identify_languages(empty_df, {}), {}).collect()


def test_rejects_text_that_diverges_from_all_language_profiles(spark, labelled):
    clean_texts = [generate_text("north", 60), generate_text("south", 900)]
    junk_texts = [
        generate_text("north", 200).upper(),
        " ".join(map(str, range(200))),
        " ".join(generate_words(random.Random(1), 200)),
    ]
    texts = [*clean_texts, *junk_texts, *EDGE_CASE_TEXTS, "a\n\n \n \na\na \na"]
    rows = [*enumerate(texts), *generate_overlapping_docs(3, 10)]
    results = assess_quality(
        create_docs_df(spark, rows), learn_language_profiles(labelled)
    ).collect()

    column_names = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows_equal(
        [[row[name] for name in column_names] for row in results],
        [(doc_id, *base_counts(text)) for doc_id, text in rows],
    )
    assert_rows_equal(
        [(row.text, row.reference_lang) for row in results if row.kept],
        zip(clean_texts, SYLLABLES),
    )
    assert not any(row.base_failed for row in results if row.text in junk_texts)


def test_language_profile_is_robust_to_one_third_spam(spark):
    rows = [
        (
            doc_id,
            (
                generate_text("north", 300, doc_id)
                if doc_id % 3
                else "buy NOW 100% " * 100
            ),
            "north",
        )
        for doc_id in range(30)
    ]
    (profile,) = learn_language_profiles(
        create_docs_df(spark, rows, LABELLED_SCHEMA), common_words=6
    ).values()
    assert sorted(profile.words) == sorted(SYLLABLES["north"].split())
    assert np.count_nonzero(profile.class_counts) == 2


def test_jensen_shannon_ranges_from_zero_for_identical_to_one_for_disjoint():
    counts = np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0], [0, 0, 0]])
    assert jensen_shannon(counts, np.array([1, 1, 0])) == pytest.approx(
        [0, 1, 0.311278, 1], abs=1e-6
    )
