"""Deduplicate passages across documents using recompression.

The technique is from Jeż, "Recompression: a simple and powerful technique for word equations" (2016).
A text starts as one symbol per word. Each step replaces either runs of the same symbol or pairs
of a "left" and a "right" symbol with new symbols. Two occurrences of a passage may be parsed
differently at their boundaries, but their interiors get the same symbols.

A symbol's id is the fingerprint of the words it represents, and its side (left or right) is derived from
that id. Ids are therefore globally consistent without a dictionary, and all steps run in one Spark stage.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import Fingerprints, mix64, factorize_rows, segmented_sum
from martwright.llm.execution import Columns
from martwright.llm.repeats import BIN_BYTES, SPANS_TYPE, Spans, annotate_repeats
from martwright.llm.texts import Texts

# Run compression drops both of a window's outer symbols and rarely shortens prose, so pair compression runs more often.
_PAIR_STEPS_PER_RUN_STEP = 7


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bin_bytes: int = BIN_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input.
    Shared symbols are only used to generate candidates; every match is verified on the words themselves.

    Adds `kept_text` (the text without the removed words and their trailing whitespace),
    `removed_spans` (the removed byte ranges), and the word counts `n_words` and `n_removed`. Null text
    yields an empty string. Texts shorter than `window` or with a null `doc_id` are unchanged. Repeats
    within the same `doc_id` are ignored, even across duplicate rows.
    """
    schema = (
        f"kept_text binary, removed_spans {SPANS_TYPE}, n_words long, n_removed long"
    )
    annotated = annotate_repeats(
        docs, RecompressionMatcher(window), schema, _build_result_columns, bin_bytes
    )
    return annotated.withColumn("kept_text", col("kept_text").cast("string"))


class _WordUnits:
    def __init__(self, texts: Texts) -> None:
        self._words = texts.words()
        self.offsets = self._words.offsets

    def values(self) -> np.ndarray:
        return self._words.hashes()

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._words.starts[starts], self._words.ends[ends - 1]

    def window_classes(self, starts: np.ndarray, width: int) -> np.ndarray:
        return factorize_rows(
            sliding_window_view(self._words.numbered()[0], width)[starts]
        )


@dataclass(frozen=True)
class RecompressionMatcher:
    window: int
    within_documents = False
    units = _WordUnits

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted(
            {max(self.window // 2, 1), max(self.window * 4 // 5, 1), self.window}
        )

    def anchors(self, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint and start position of each window's anchor.

        The anchor is `length` words long and starts at the highest-level symbol from which it fits in the window.
        Only the window's interior is considered: the symbols it is parsed into regardless of context. Each
        step shrinks the interior by dropping outer symbols that could have merged with one outside it.
        """
        fingerprints = Fingerprints(values)
        # Symbol `n` covers words `offsets[n]` to `offsets[n + 1]`. An interior spans `offsets[low]` to `offsets[high]`.
        offsets = np.arange(len(values) + 1)
        windows = np.arange(len(values) - self.window + 1)
        low, high = windows, windows + self.window
        starts = windows.copy()
        for step in count():
            symbol_ids = fingerprints.of(offsets[:-1], offsets[1:])
            keep_mask = np.ones(len(offsets), bool)
            if step % (_PAIR_STEPS_PER_RUN_STEP + 1) == 0:
                keep_mask[1:-1] = symbol_ids[:-1] != symbol_ids[1:]
                low, high = low + 1, high - 1
            else:
                is_right = mix64(symbol_ids + np.uint64(step)).view(np.int64) < 0
                keep_mask[1:-1] = is_right[:-1] | ~is_right[1:]
                low = low + is_right[low]
                high = high - ~is_right[high - 1]
            ranks = np.cumsum(keep_mask)
            offsets = offsets[keep_mask]
            low = (ranks - keep_mask)[low]
            high = ranks[high] - 1

            active = np.flatnonzero(
                (low < high) & (offsets[low] + length <= windows + self.window)
            )
            if not len(active):
                return fingerprints.of(starts, starts + length), starts
            windows = windows[active]
            low = low[active]
            high = high[active]
            starts[windows] = offsets[low]


def _build_result_columns(texts: Texts, spans: Spans) -> Columns:
    words = texts.words()
    next_word_starts = np.append(words.starts, len(texts.data))[
        np.searchsorted(words.starts, spans.ends)
    ]
    spans = spans._replace(
        ends=np.minimum(next_word_starts, texts.offsets[spans.owners + 1])
    ).merged()
    n_removed = np.searchsorted(words.starts, spans.ends) - np.searchsorted(
        words.starts, spans.starts
    )
    return [
        spans.cut_from(texts),
        spans.listed(texts),
        words.counts(),
        segmented_sum(n_removed, spans.offsets(texts)),
    ]
