"""Test BPE, addressable codes and the token store against the `tokenizers` library. All texts are synthetic."""

import os
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import bpe
from martwright.llm.addressable_codes import (
    DirectlyAddressableCodes,
    choose_widths,
    encode_codes,
)
from martwright.llm.pieces import TOKEN_ID_DTYPE, TOKENIZER_FILE
from martwright.llm.texts import Texts
from martwright.llm.token_store import Shard, TokenStore
from tests.llm.corpus import create_docs_df, generate_overlapping_docs
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r,.'sa1é\x1c\x85\xa0   　",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "the",
    "aaa",
    "𞓐",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition) -> bpe.BpeCodec:
    return bpe.BpeCodec(definition)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
def test_codec_matches_reference_tokenizer_and_round_trips(library, codec, texts):
    ids, offsets = codec.encode(Texts.of(pa.array(texts)))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(library, text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_encodes_edge_case_rows(spark, library):
    rows = [*generate_overlapping_docs(1, 8), (7, "ab" * 50_000)]
    encoded_df = bpe.encode(create_docs_df(spark, rows), round_trip=True)
    expected = [
        (
            doc_id,
            packed(ids := encode_text(library, text)),
            len(ids),
            text or "",
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df.select("doc_id", "ids", "n_tokens", "decoded", "result"), expected
    )
    assert not bpe.encode(create_docs_df(spark, [])).collect()


def test_decodes_invalid_token_sequences(spark, library):
    sequences = [
        [],
        [50256, 99_999, 64],
        *(encode_text(library, "📦é漢")[start:-1] for start in range(3)),
    ]
    rows = [
        (packed(ids), library.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ] + [(None, "")]
    assert_rows_equal(
        bpe.decode(
            create_docs_df(spark, rows, "packed binary").selectExpr("packed AS ids")
        ),
        rows,
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            create_docs_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(0, 32), st.integers(0, 99))
def test_codes_support_random_access(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(2**bits, size=size) >> rng.integers(bits + 1, size=size)
    ).astype(np.uint32)
    codes = DirectlyAddressableCodes(encode_codes(values))
    positions = rng.permutation(size)
    assert codes.all().tolist() == values.tolist()
    assert codes.at(positions).tolist() == values[positions].tolist()
    with pytest.raises(IndexError):
        codes.at(np.array([size]))


def test_small_values_encode_compactly_despite_outlier():
    values = np.array([3] * 10_000 + [2**32 - 1], np.uint32)
    assert choose_widths(values)[0] == 2
    assert len(encode_codes(values)) < len(values) / 2


def test_store_orders_documents_and_supports_random_access(
    spark, tmp_path, library, like_large_data
):
    rows = generate_overlapping_docs(2, 8)[:-1]
    store = TokenStore(spark, str(tmp_path / "a store")).write(
        create_docs_df(spark, rows), shard_text_bytes=900
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    sequences = [[*encode_text(library, text), 0] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    assert_rows_equal(
        store.documents(),
        [
            (doc_id, offset, len(ids), packed(ids))
            for (doc_id, _), offset, ids in zip(rows, offsets, sequences)
        ],
    )

    all_tokens = sum(sequences, [])
    assert_rows_equal(
        store.tokens_at(spark.range(-5, len(all_tokens) + 5, 1, 1).toDF("position")),
        enumerate(all_tokens),
    )
    last_shard = store.manifest().orderBy("start", ascending=False).first()
    assert (
        Shard.open(f"{store.uri}/{last_shard.file}").tokens.all().tolist()
        == all_tokens[last_shard.start :]
    )


def test_store_handles_empty_corpus(spark, tmp_path):
    assert (
        not TokenStore(spark, str(tmp_path))
        .write(create_docs_df(spark, []))
        .documents()
        .collect()
    )
