"""Directly addressable codes: a variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Level 0 holds the lowest bits of every value, level 1 the next bits of the values that have more, and
so on. A continuation bitmap flags the values that extend to the next level. A value's index there is
its rank (the number of set bits before it), which a rank directory provides in constant time.

The binary layout is little-endian, and every section is padded to a multiple of eight bytes:

    uint64        number of levels
    uint64[2]     for each level, its chunk width in bits and its number of chunks
    for each level:
        bits      the chunks
        bits      except on the last level: the continuation bitmap, in blocks of 512 bits
        uint64[]  except on the last level: the number of set bits before each block
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import lengths_to_offsets

# Chunks of these widths never cross a byte boundary.
_CHUNK_WIDTHS = (8, 4, 2, 1)
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITS_PER_FLAG = 1 + 64 / _BLOCK_BITS


def choose_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimise the encoded size of these unsigned 32-bit values."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_offset = [
        len(values),
        *(np.count_nonzero(values >= 1 << bits) for bits in range(1, max_bits)),
    ]

    @cache
    def find_best_plan(bit_offset: int) -> tuple[float, tuple[int, ...]]:
        plans = []
        for width in _CHUNK_WIDTHS:
            cost, rest = (
                find_best_plan(bit_offset + width)
                if bit_offset + width < max_bits
                else (0, ())
            )
            plans.append(
                (
                    cost
                    + counts_by_offset[bit_offset]
                    * (width + _BITS_PER_FLAG * bool(rest)),
                    (width, *rest),
                )
            )
        return min(plans)

    return find_best_plan(0)[1]


def encode_codes(values: np.ndarray) -> bytes:
    widths = choose_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths):
        header += [width, len(values)]
        lanes = (
            _pad_to_multiple(values.astype(np.uint8) & _mask(width), 64 // width)
            .reshape(-1, 8 // width)
            .T
        )
        sections.append(sum(lane << (i * width) for i, lane in enumerate(lanes)))
        if level < len(widths) - 1:
            has_more_bits = values > _mask(width)
            bitmap = _pad_to_multiple(
                np.packbits(has_more_bits, bitorder="little"), _BLOCK_BITS // 8
            ).view("<u8")
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u8")]
            values = values[np.flatnonzero(has_more_bits)] >> width
    return b"".join(
        section.tobytes() for section in [np.array(header, "<u8"), *sections]
    )


class _Level(NamedTuple):
    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte, shift = np.divmod(indices * self.width, 8)
        return ((self.chunks[byte] >> shift) & _mask(self.width)).astype(np.uint32)

    def all_chunks(self) -> np.ndarray:
        lanes = [
            (self.chunks >> shift) & _mask(self.width)
            for shift in range(0, 8, self.width)
        ]
        return np.column_stack(lanes).ravel()[: self.size].astype(np.uint32)

    def is_marked(self, indices: np.ndarray) -> np.ndarray:
        byte, shift = np.divmod(indices, 8)
        return (self.bitmap.view(np.uint8)[byte] >> shift) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits in the bitmap before each index."""
        block, bit = np.divmod(indices, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & _mask(prefix_bits)
        return (self.directory[block] + np.bitwise_count(words).sum(axis=1)).astype(
            np.int64
        )


class DirectlyAddressableCodes:
    """A zero-copy view of encoded bytes, so only the accessed parts of a memory-mapped file are read."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        words = np.frombuffer(encoded, "<u8")
        header, rest = np.split(words[1:], [2 * int(words[0])])
        self._levels = []
        for level_number, (width, size) in enumerate(header.reshape(-1, 2).tolist(), 1):
            n_blocks = -(-size // _BLOCK_BITS) if level_number < words[0] else 0
            lengths = [-(-size * width // 64), n_blocks * _BLOCK_WORDS, n_blocks]
            chunks, bitmap, directory, rest = np.split(rest, np.cumsum(lengths))
            self._levels.append(
                _Level(width, size, chunks.view(np.uint8), bitmap, directory)
            )

    def __len__(self) -> int:
        return self._levels[0].size

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices. Each lookup reads one chunk and one bitmap block per level."""
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"There are only {len(self)} values")
        values = np.zeros(len(indices), np.uint32)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_more_bits = level.is_marked(indices)
                pending = pending[has_more_bits]
                indices = level.rank(indices[has_more_bits])
                shift = shift + level.width
        return values

    def all(self) -> np.ndarray:
        """Decode all values. A full scan needs no rank queries because each level's chunks are read in order."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            continued = np.flatnonzero(
                np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
            )
            high_bits = values << level.width
            values = level.all_chunks()
            values[continued] |= high_bits
        return values


def _mask(bits: int | np.ndarray) -> int | np.ndarray:
    return (1 << bits) - 1


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
