"""Batches of texts and their words, backed by one UTF-8 byte array to avoid a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    segmented_sum,
    unpack_binary,
)

_HASH_BATCH_WORDS = 1 << 16


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text `n` is `data[offsets[n]:offsets[n + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        return cls(*unpack_binary(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def is_space(self) -> np.ndarray:
        """Return whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def words(self, separator_mask: np.ndarray | None = None) -> "Words":
        """Split the texts into words on whitespace, or on the bytes flagged in `separator_mask`."""
        in_word = ~(self.is_space() if separator_mask is None else separator_mask)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def terms(self) -> "Words":
        """Return normalized words: runs of lowercased ASCII letters, digits and non-ASCII characters."""
        lowercased = self.lowered()
        data = lowercased.data
        return lowercased.words(
            (data - np.uint8(ord("a")) >= 26)
            & (data - np.uint8(ord("0")) >= 10)
            & (data < 0x80)
        )

    def character_counts(self) -> np.ndarray:
        return segmented_sum(self.data & 0xC0 != 0x80, self.offsets)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy arbitrary byte ranges into a binary column."""
        # Even-indexed values are the requested ranges. The gaps between may have negative lengths, but are never read.
        with_gaps = pack_binary(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def eight_bytes(self, byte_order: str = "<") -> np.ndarray:
        """Return the eight bytes starting at each position as a uint64, zero-padded after the last text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The byte ranges of words. The words of text `n` are at indices `offsets[n]:offsets[n + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and this batch's vocabulary."""
        encoded = self.texts.slices(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word that is stable across batches."""
        blocks = self.texts.eight_bytes()
        hashes = np.empty(len(self.starts), np.uint64)
        for start in range(0, len(hashes), _HASH_BATCH_WORDS):
            batch_slice = slice(start, start + _HASH_BATCH_WORDS)
            hashes[batch_slice] = _hash_ranges(
                blocks, self.starts[batch_slice], self.ends[batch_slice]
            )
        return hashes


def _hash_ranges(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each range by summing the hashes of its 8-byte blocks, each seeded with the remaining length."""

    def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (ends - starts).astype(np.uint64)
        excess_bits = np.uint64(64) - (
            np.minimum(remaining_bytes, np.uint64(8)) << np.uint64(3)
        )
        return mix64((blocks[starts] << excess_bits) + remaining_bytes * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, ends)
    long_indices = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_indices] - starts[long_indices] - 1) // 8
    block_starts = np.repeat(starts[long_indices], extra_blocks) + 8 * ranges(
        np.ones_like(extra_blocks), extra_blocks
    )
    hashes[long_indices] += segmented_sum(
        hash_blocks(block_starts, np.repeat(ends[long_indices], extra_blocks)),
        lengths_to_offsets(extra_blocks),
        np.uint64,
    )
    return hashes
