"""NumPy and Arrow helpers for ragged arrays: variable-length sequences stored as flat values plus offsets."""

from functools import cache

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of `width` elements that fits within one sequence."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def segmented_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode matrix rows by exact equality, assigning codes in order of first appearance."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def first_occurrence_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of each element's first occurrence. `ids` must be small non-negative integers."""
    first_indices = np.full(ids.max(initial=-1) + 1, len(ids))
    np.minimum.at(first_indices, ids, np.arange(len(ids)))
    return first_indices[ids]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class Fingerprints:
    """Karp-Rabin rolling hashes over spans of a sequence. Equal spans have the same fingerprint on any machine."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = _get_powers(len(values) + 1)
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[1:], out=self._prefixes[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of `width` values."""
        return (self._prefixes[width:] - self._prefixes[:-width]) * self._inverses[
            :-width
        ]


_CACHED_POWERS = 1 << 18


def _get_powers(count: int) -> np.ndarray:
    return (
        _get_cached_powers()[:, :count]
        if count <= _CACHED_POWERS
        else _compute_powers(count)
    )


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(_CACHED_POWERS)


def _compute_powers(count: int) -> np.ndarray:
    """Return two rows: the first `count` powers of `GOLDEN_GAMMA` modulo 2**64, and their modular inverses."""
    factors = np.repeat(
        np.array([[GOLDEN_GAMMA], [pow(int(GOLDEN_GAMMA), -1, 1 << 64)]], np.uint64),
        count,
        axis=1,
    )
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)
