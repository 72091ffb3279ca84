"""Benchmark decontamination: detect benchmark passages in training text, tolerating word substitutions.

A spaced seed is the hash of the words that a fixed mask selects from a span of text, as in Ma, Tromp
and Li, "PatternHunter" (2002). A substitution at an ignored position leaves the seed unchanged. Document
seeds are joined with benchmark seeds, and each hit is verified by comparing the surrounding words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    expr,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sequence_ids_at,
    pack_rows,
    unpack_binary,
)
from martwright.llm.execution import (
    Columns,
    map_batches,
    store,
    temporary_tables,
    document_version_hash,
    unique_column_name,
)
from martwright.llm.texts import Texts
from martwright.operators.joins import find_hot_keys, join_on_keys

# Cap the Bloom filter at 2**21 64-bit words (16 MB). Saturation only sends more false positives to the join.
_MAX_FILTER_INDEX_BITS = 21
# Offsets of the three 6-bit fields of a seed that select its bit positions within a filter word.
_PROBE_SHIFTS = (0, 6, 12)
# Sentinel for context positions outside the text.
_PADDING_HASH = 0
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for overlaps: `window` consecutive words with at most `substitutions` mismatches.

    In `masks`, `#` selects a word and `.` ignores one. Raises `ValueError` if the masks could miss an overlap.
    """

    masks: tuple[str, ...] = ("####.##", "###.#..##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in self.picked(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap in which the words {replaced} are replaced"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a matching window."""
        return self.window - min(map(len, self.masks))

    @staticmethod
    def picked(mask: str) -> list[int]:
        return [position for position, char in enumerate(mask) if char == "#"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps between documents and `benchmark`, a table of `item_id` and `text`.

    Word comparison ignores ASCII case and punctuation. An item shorter than the window must match in
    full with no substitutions. Items shorter than every mask, or with null text, never match.

    Returns one row per document, item and alignment: `doc_id`, the `version` hash of its text,
    `item_id`, the word range from `first_word` to `end_word` (exclusive), and the minimum `substitutions`
    in any window. A passage shared by several items is attributed to the smallest `item_id`.
    """
    texts = docs.select("doc_id", document_version_hash().alias("version"), "text")
    items = benchmark.select("item_id", "text")
    seed_columns = "seed long, place long, n_words long, context binary"
    with temporary_tables(docs.sparkSession) as materialize:
        item_seeds = materialize(
            map_batches(
                items,
                f"item_id long, {seed_columns}",
                partial(_extract_seeds, seeds, None),
                _BATCH_BYTES,
            )
            .groupBy("seed", col("context").alias("item_context"))
            .agg(F.min(struct("item_id", "place", "n_words")).alias("item"))
        )
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds)
        )
        extract_fn = partial(
            _extract_seeds,
            seeds,
            lambda hashes: _might_contain(bloom_filter.value, hashes),
        )
        doc_seeds = materialize(
            map_batches(
                texts,
                f"doc_id long, version long, {seed_columns}",
                extract_fn,
                _BATCH_BYTES,
            )
        )

        hits = join_on_keys(
            doc_seeds,
            item_seeds,
            ["seed"],
            "inner",
            hot=find_hot_keys(doc_seeds, "seed"),
        )
        schema = "doc_id long, version long, item_id long, alignment long, first long, end long, substitutions long"
        return store(
            map_batches(hits, schema, partial(_verify_hits, seeds))
            .groupBy("doc_id", "version", "item_id", "alignment")
            .agg(
                F.min("first").alias("first_word"),
                F.max("end").alias("end_word"),
                F.min("substitutions").alias("substitutions"),
            )
            .drop("alignment")
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add `contaminated`, `n_items` (number of items matched) and `longest_overlap` (in words).

    See `find_overlaps`. Each row is evaluated on its own text, even if its `doc_id` is null or duplicated.
    Null or empty texts are never flagged, and an empty benchmark flags nothing.
    """
    summary_name = unique_column_name(docs, "found")
    longest_overlap = F.max(col("end_word") - col("first_word"))
    summaries = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id", "version")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            longest_overlap.alias("longest_overlap"),
        )
        .select(struct("*").alias(summary_name))
    )
    summary = col(summary_name)
    joined = docs.join(
        summaries,
        [
            summary.doc_id.eqNullSafe(col("doc_id")),
            summary.version == document_version_hash(),
        ],
        "left",
    )
    metrics = {
        name: zeroifnull(summary[name]) for name in ("n_items", "longest_overlap")
    }
    return joined.withColumns({"contaminated": summary.isNotNull(), **metrics}).drop(
        summary_name
    )


def _extract_seeds(
    seeds: SpacedSeeds,
    screen: Callable[[np.ndarray], np.ndarray] | None,
    batch: pa.RecordBatch,
) -> Columns:
    """Extract seeds that pass the optional `screen` prefilter, with their positions and context word hashes."""
    words = Texts.of(batch["text"]).terms()
    n_words = len(words.starts)
    padded = np.pad(words.hashes(), (0, seeds.window))
    seeds_by_mask = []
    for mask_index, mask in enumerate(seeds.masks):
        hashes = np.full(n_words, mask_index, np.uint64)
        for position in seeds.picked(mask):
            hashes *= GOLDEN_GAMMA
            hashes += padded[position : position + n_words]
        hashes = mix64(hashes)
        starts = np.flatnonzero(screen(hashes)) if screen else np.arange(n_words)
        starts = starts[
            starts + len(mask)
            <= words.offsets[sequence_ids_at(words.offsets, starts) + 1]
        ]
        seeds_by_mask.append([hashes[starts].view(np.int64), starts])
    hashes, starts = np.concatenate(seeds_by_mask, axis=1)

    row_ids = sequence_ids_at(words.offsets, starts)
    first = words.offsets[row_ids]
    end = words.offsets[row_ids + 1]
    indices = starts[:, None] + np.arange(-seeds.lead, seeds.window)
    contexts = np.where(
        (indices >= first[:, None]) & (indices < end[:, None]),
        padded[indices],
        _PADDING_HASH,
    )
    return [
        *batch.drop_columns("text").take(row_ids).columns,
        hashes,
        starts - first,
        end - first,
        pack_rows(contexts),
    ]


def _verify_hits(seeds: SpacedSeeds, hits: pa.RecordBatch) -> Columns:
    """Return the hits that have a window within the substitution limit, with the word range those windows cover."""
    doc, item = (
        unpack_binary(hits[name], np.uint64)[0].reshape(len(hits), -1)
        for name in ("context", "item_context")
    )
    item_ids, item_positions, item_lengths = hits["item"].flatten()
    width = np.minimum(item_lengths.to_numpy(), seeds.window)
    max_substitutions = np.where(width == seeds.window, seeds.substitutions, 0)

    costs = np.where(
        (doc == _PADDING_HASH) | (item == _PADDING_HASH), seeds.window, doc != item
    )
    prefix_sums = np.pad(np.cumsum(costs, axis=1), ((0, 0), (1, 0)))
    shifts = np.arange(seeds.lead + 1)
    substitutions = (
        np.take_along_axis(prefix_sums, shifts + width[:, None], axis=1)
        - prefix_sums[:, shifts]
    )
    is_match = substitutions <= max_substitutions[:, None]

    positions = hits["place"].to_numpy()
    first = positions - seeds.lead + is_match.argmax(axis=1)
    end = positions - is_match[:, ::-1].argmax(axis=1) + width
    columns = [
        hits["doc_id"],
        hits["version"],
        item_ids,
        positions - item_positions.to_numpy(),
        first,
        end,
    ]
    return [
        column.take(np.flatnonzero(is_match.any(axis=1)))
        for column in [*columns, substitutions.min(axis=1)]
    ]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits select the word, and its low bits select the bits to set."""
    index_bits = min((4 * seeds.count() + 1).bit_length(), _MAX_FILTER_INDEX_BITS)
    probes = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits))
        .agg(bit_or(expr(probes)))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    index_bits = len(bloom_filter).bit_length() - 1
    words = bloom_filter[(seeds >> (64 - index_bits)).view(np.int64)]
    return (
        np.bitwise_and.reduce(
            [words >> ((seeds >> shift) & 63) for shift in _PROBE_SHIFTS]
        )
        & 1
        == 1
    )
