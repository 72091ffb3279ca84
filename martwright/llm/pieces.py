"""Cache byte-level BPE encodings so that each distinct piece of text is encoded once.

These tokenizers pre-tokenize text with a fixed regex and never merge across the resulting boundaries.
Some boundaries can be detected from the neighbouring bytes alone. Splitting on those yields pieces,
mostly single words, whose token ids are context-independent and safe to cache.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from martwright.llm.arrays import pack_binary, unpack_binary
from martwright.llm.texts import Texts

# `ids` columns store each text's token ids as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKENIZER_FILE = "byte_bpe_50k.json"

_SPARE_CODE_POINTS = count(0x100)
# Byte-to-Unicode mapping used by vocabularies: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards.
BYTE_ALPHABET = "".join(
    chr(b if chr(b).isprintable() and b != ord(" ") else next(_SPARE_CODE_POINTS))
    for b in range(256)
)

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 32
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_MULTIBYTE_SPACE_BYTES = [0xC2, 0x80, 0x81, 0x9A]

Built = TypeVar("Built")


def broadcast_tokenizer(
    spark: SparkSession, path: str | None, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer's JSON file and return a getter that lazily runs `factory(json)` on each worker.

    `path` defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        tokenizer_json = file.read()
    _require_byte_level_bpe(json.loads(tokenizer_json))
    tokenizer_bc = spark.sparkContext.broadcast(_LazyTokenizer(factory, tokenizer_json))
    return lambda: tokenizer_bc.value.built


class PieceCache:
    """Bounded cache mapping text pieces to their packed token ids."""

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, encode_piece: Callable[[str], bytes], texts: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and the per-text offsets, calling `encode_piece` on cache misses."""
        boundaries = piece_offsets(texts)
        pieces = pack_binary(texts.data, boundaries).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        is_miss = ~encodings.astype(bool)
        encodings[is_miss] = np.fromiter(
            (encode_piece(p.decode("utf-8", "replace")) for p in distinct[is_miss]),
            object,
        )

        if len(self._known) > _MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_PIECES * 3 // 4))
        is_miss &= (
            pc.binary_length(pieces.dictionary).to_numpy() <= _MAX_CACHED_PIECE_BYTES
        )
        self._known.update(zip(distinct[is_miss], encodings[is_miss], strict=True))
        ids, offsets = unpack_binary(
            pa.array(encodings, pa.large_binary()).take(pieces.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]


def is_single_pretoken(piece: str) -> bool:
    """Return whether the pre-tokenizer is guaranteed not to split a piece. This lets most pieces skip the regex."""
    return piece.removeprefix(" ").isalpha()


def piece_offsets(texts: Texts) -> np.ndarray:
    """Return the byte offsets of piece boundaries.

    Splits where whitespace begins, between a Latin letter and `,` or `.`, and between a single newline and a word.
    """
    data = texts.data
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord(","))
        | (data == ord("."))
    )
    padded = np.pad(data, 2)
    prev2, prev, current, next_byte = (padded[shift:][positions] for shift in range(4))
    # U+00C0 to U+00FF are all letters except for the multiplication and division signs.
    after_letter = _is_ascii_letter(prev) | (
        (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    )
    maybe_after_space = (prev <= ord(" ")) | (
        (prev >= 0x80) & np.isin(prev2, _MULTIBYTE_SPACE_BYTES)
    )
    is_space_start = (current <= ord(" ")) & ~maybe_after_space

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | is_space_start
    is_boundary[
        positions[
            is_space_start
            & (current == ord("\n"))
            & (_is_ascii_letter(next_byte) | (next_byte == 0xC3))
        ]
        + 1
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


@dataclass
class _LazyTokenizer:
    """Broadcast wrapper that builds the tokenizer on first access.

    A worker caches the broadcast value, and with it the tokenizer, until it runs a task that doesn't use it.
    """

    build: Callable[[str], object]
    definition: str

    @cached_property
    def built(self) -> object:
        return self.build(self.definition)


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_texts = Texts.of(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"],
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        # An added token must not be able to occur inside a single word or span a piece boundary.
        *(
            token["content"].isspace() or is_single_pretoken(token["content"])
            for token in added_tokens
        ),
        len(piece_offsets(added_texts)) > len(added_texts.offsets),
    ]
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
