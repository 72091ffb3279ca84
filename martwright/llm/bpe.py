"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library."""

import json
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import pack_binary, unpack_binary
from martwright.llm.execution import Columns, with_batch_columns
from martwright.llm.pieces import (
    BYTE_ALPHABET,
    TOKEN_ID_DTYPE,
    PieceCache,
    is_single_pretoken,
    broadcast_tokenizer,
)
from martwright.llm.texts import Texts

# Sentinel for both ends of the symbol list, and for symbols merged into their left neighbour.
_NO_SYMBOL = -1
# Larger batches allow more reuse of repeated pieces.
_BATCH_BYTES = 4 << 20


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding `ids` (packed as `pieces.TOKEN_ID_DTYPE`) and the token count `n_tokens`.

    No special tokens are added, but any that appear in the text map to their ids. Null or empty text
    produces no ids. With `round_trip`, the same pass also decodes the ids into `decoded`.
    """
    get_codec = broadcast_tokenizer(docs.sparkSession, tokenizer_path, BpeCodec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_codec().encode(Texts.of(batch["text"]))
        columns = [pack_binary(ids, offsets), np.diff(offsets)]
        return [*columns, get_codec().decode(ids, offsets)] if round_trip else columns

    schema = "ids binary, n_tokens long" + (", decoded binary" if round_trip else "")
    encoded = with_batch_columns(docs, ["text"], schema, encode_batch, _BATCH_BYTES)
    return _cast_decoded_to_string(encoded) if round_trip else encoded


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    Special tokens are kept, unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    Null decodes to an empty string.
    """
    get_codec = broadcast_tokenizer(df.sparkSession, tokenizer_path, BpeCodec)
    decoded = with_batch_columns(
        df,
        ["ids"],
        "decoded binary",
        lambda batch: [
            get_codec().decode(*unpack_binary(batch["ids"], TOKEN_ID_DTYPE))
        ],
    )
    return _cast_decoded_to_string(decoded)


class BpeCodec:
    """A BPE encoder and decoder built from the vocabulary and merges in a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        self._byte_ids = [vocabulary[char] for char in BYTE_ALPHABET]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer so that letter and digit classes match its Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = PieceCache()

        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        # Unknown ids and `_NO_SYMBOL` map to the empty last entry.
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        # `_merges[rank]` holds the (left, right, merged) symbols, and `_ranks[left][right]` holds the rank.
        self._merges = []
        self._ranks = [{} for _ in range(len(self._strings))]
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges.append(
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
            )
            self._ranks[vocabulary[left]][vocabulary[right]] = rank

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._cache.encode(self._encode_piece, texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids by concatenating the bytes of its tokens."""
        data, token_offsets = unpack_binary(
            self._strings.take(np.minimum(ids, len(self._strings) - 1))
        )
        return pack_binary(data, token_offsets[offsets])

    def merge(self, word: bytes) -> list[int]:
        """Apply the merges to one word in O(n log n), lowest rank first, breaking ties from left to right.

        The symbols form a doubly linked list, and a heap holds the rank and position of each candidate
        pair. The heap uses lazy deletion: entries invalidated by a merge are left in place and skipped
        as stale when popped.
        """
        ranks, merges = self._ranks, self._merges
        symbols = [_NO_SYMBOL, *map(self._byte_ids.__getitem__, word), _NO_SYMBOL]
        size = len(symbols)
        prev_pos = list(range(-1, size - 1))
        next_pos = list(range(1, size + 1))
        heap = [
            rank * size + pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry % size
            left, right, merged = merges[entry // size]
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, rank * size + before)
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _encode_piece(self, piece: str) -> bytes:
        if is_single_pretoken(piece):
            return array("I", self.merge(piece.encode())).tobytes()
        ids = array("I")
        for part in self._special.split(piece):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for _, (start, end) in self._splitter.pre_tokenize_str(part):
                    ids.extend(self.merge(part[start:end].encode()))
        return ids.tobytes()


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
