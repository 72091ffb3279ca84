"""Tests for the built-in queries on the sample corpus, and for the pipeline on synthetic documents."""

import os
import random
import zlib
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm import queries, queries_sql
from martwright.llm.pieces import TOKENIZER_FILE
from tests.llm.corpus import CONFLICTING_COLUMNS, create_docs_df, generate_words
from tests.llm.test_language_and_quality import base_counts, generate_text
from tests.llm.test_lm_scoring import ReferenceLanguageModel
from tests.llm.test_tokens import encode_text, packed
from tests.support import assert_rows_equal, read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(corpus_dir, "documents")}


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="groups",
        ),
    ],
)
def test_result_matches_sql(spark, sample_dir, run, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = run(spark, sample_dir)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_token_digests(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected_encoded = []
    expected_stored = []
    offset = 0
    for doc_id, text in texts.items():
        ids = encode_text(tokenizer, text)
        expected_encoded.append(
            (doc_id, len(ids), digest(packed(ids)), digest(text.encode()))
        )
        expected_stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 0])))
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected_encoded)
    assert_rows_equal(queries.addressable_tokens(spark, corpus_dir), expected_stored)


def test_repeated_bytes(spark, corpus_dir, texts):
    seen, expected = set(), []
    for doc_id, text in texts.items():
        data, removed = text.encode(), set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                removed.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        deduped = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
                digest(deduped),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, corpus_dir), expected)


def test_language_model_scores(spark, corpus_dir, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=3
    )
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    assert_rows_equal([row[:2] for row in actual], held_out.items())
    for row in actual:
        scores = row.n_tokens, row.n_known, row.base_score, row.score, row.train_tokens
        assert scores == pytest.approx(model.scores(texts[row.doc_id]))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    actual = queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in actual} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in actual
    ) > 0.95 * len(actual)


def test_quality_predictions_match_labels(spark, sample_dir):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *base_counts(row["text"]))
        for row in read_table(sample_dir, "documents")
    ]
    assert_rows_equal([row[:7] for row in actual], expected)
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    for label, min_recall in [(1, 0.99), (0, 0.85)]:
        is_correct = [
            row.kept == label
            for row in actual
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def write_corpus(
    spark, output_dir, rows: list[tuple], benchmark_text: str | None
) -> str:
    create_docs_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_docs_df(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, third, passage, benchmark_text = (
        generate_text("north", 150, seed) for seed in range(5)
    )
    retained = {
        1: f"{first} {passage}",
        3: f"{second} ",
        5: generate_text("south", 30_000),
        None: generate_text("south", 50, 1),
    }
    texts = {
        **retained,
        2: f"{first} edited {passage}",
        3: f"{second} {passage}",
        4: f"{third} {benchmark_text}",
        6: passage,
    }
    rows = [
        (doc_id, text, "south" if doc_id in (5, None) else "north", len(text))
        for doc_id, text in texts.items()
    ]
    cyrillic_text = " ".join(generate_words(random.Random(1), 80, "жи ло ма ну"))
    rows += [
        rows[0],
        (7, None, "north", None),
        (8, "", None, 0),
        (9, "12 34", None, 5),
        (10, cyrillic_text, None, 1),
    ]

    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, benchmark_text)
    )
    expected = [
        (doc_id, text, len(text), True)
        for doc_id, text in [*retained.items(), (1, retained[1])]
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars", "round_trips"), expected
    )
    assert {
        row[name]
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
        if name != "ids"
    } == {"mine"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], None)
    ).collect()
