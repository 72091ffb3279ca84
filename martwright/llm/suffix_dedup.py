"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

The construction follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007). There is no global suffix array for the corpus. Suffixes are partitioned across
tasks by the minimizer of their leading bytes, so that candidate duplicates are sorted together.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from martwright.llm.arrays import Fingerprints, run_start_mask, segmented_sum
from martwright.llm.execution import Columns
from martwright.llm.repeats import BIN_BYTES, SPANS_TYPE, Spans, annotate_repeats
from martwright.llm.texts import Texts

# Length of the q-grams used for the initial buckets: the number of bytes in a 64-bit integer.
_GRAM_BYTES = 8


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bin_bytes: int = BIN_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same text. Substrings
    are matched against the original input, may overlap, and never cross documents. Different texts with
    the same ID are ordered by their hash.

    Adds `kept`, the remaining bytes, which may not be valid UTF-8; `removed_spans`, the maximal
    removed byte ranges; and the byte counts `n_bytes` and `n_removed`. Nothing is removed from null or
    short texts, or from rows with a null `doc_id`. Identical rows don't count as duplicates of each other.
    """
    schema = f"kept binary, removed_spans {SPANS_TYPE}, n_bytes long, n_removed long"
    return annotate_repeats(
        docs, _SuffixMatcher(min_bytes), schema, _build_result_columns, bin_bytes
    )


def bucket_pointers(texts: Texts, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array, sorted by the first `depth` bytes.

    Suffixes are initially bucketed by q-gram. Each step sorts every bucket that still has multiple
    members by the pointer of the suffix `offset` bytes ahead, splits it where those differ and
    updates the pointers. The next step reads the updated pointers, which doubles the sorted depth.
    Suffixes extend into the following texts and are zero-padded after the last one.
    """
    sorted_depth = min(_GRAM_BYTES, depth)
    keys = texts.eight_bytes(">").astype(np.uint64) >> np.uint64(64 - 8 * sorted_depth)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    positions = np.arange(len(suffixes))
    pointers = np.full(len(suffixes) + depth, -1)
    while True:
        is_start = run_start_mask(keys)
        buckets = np.maximum.accumulate(positions * is_start)
        pointers[suffixes] = buckets
        if sorted_depth == depth:
            return pointers[:-depth]
        tied_indices = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        suffixes = suffixes[tied_indices]
        positions = positions[tied_indices]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = (buckets[tied_indices] << 32) + pointers[offset:][suffixes]
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        sorted_depth += offset


class _ByteUnits:
    def __init__(self, texts: Texts) -> None:
        self._texts = texts
        self.offsets = texts.offsets

    def values(self) -> np.ndarray:
        return self._texts.data

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends

    def window_classes(self, starts: np.ndarray, width: int) -> np.ndarray:
        return bucket_pointers(self._texts, width)[starts]


@dataclass(frozen=True)
class _SuffixMatcher:
    window: int
    within_documents = True
    units = _ByteUnits

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted(
            {max(self.window // 3, 1), max(self.window * 5 // 6, 1), self.window}
        )

    def anchors(self, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimizer: its leftmost substring of `length` bytes with the smallest fingerprint."""
        hashes = Fingerprints(values).sliding(length)
        position_mask = np.uint64(0xFFFFFFFF)
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        num_covered = 1
        num_candidates = self.window - length + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            num_covered += step
        positions = (minimizers & position_mask).view(np.int64)
        return hashes[positions], positions


def _build_result_columns(texts: Texts, spans: Spans) -> Columns:
    removed_bytes = segmented_sum(spans.ends - spans.starts, spans.offsets(texts))
    return [
        spans.cut_from(texts),
        spans.listed(texts),
        np.diff(texts.offsets),
        removed_bytes,
    ]
