"""The distributed stage of substring deduplication: shuffling identical text windows to the same task.

One row per window would be far larger than the corpus. Instead, each window selects an *anchor*, a
substring determined only by the window's content. Adjacent windows usually share an anchor and are
shuffled together as a *segment*. Identical windows have identical anchors, so:

1. a segment with a unique anchor is never extracted from its text;
2. the other segments are partitioned into bins by anchor, where a `WindowMatcher` compares their windows exactly;
3. a bin skewed by a hot anchor is salted across many tasks. Windows with no earlier duplicate in their
   task select a longer anchor and are reshuffled, until the anchor is the whole window.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from martwright.llm.arrays import (
    run_start_mask,
    first_occurrence_indices,
    mix64,
    lengths_to_offsets,
    sequence_ids_at,
    offsets_to_sequence_ids,
    pack_binary,
    factorize_rows,
    run_offsets,
    segmented_sum,
    window_starts,
)
from martwright.llm.execution import (
    Columns,
    with_batch_columns,
    map_batches,
    map_cogroups,
    map_groups,
    store,
    temporary_tables,
    document_version_hash,
    unique_column_name,
)
from martwright.llm.parcels import PARCELS, BinRouter, unpack_payload, unpack_records
from martwright.llm.texts import Texts

# Approximate amount of text that a task processes at once.
BIN_BYTES = 8 << 20
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Small enough for the working arrays to fit in the CPU cache.
_STRIDE = 1 << 16
_COMPARED_BYTES = 1 << 18
_MAX_WINDOWS_PER_SEGMENT = 1 << 12
# A document byte range, with flags for whether its anchor repeats in the batch and whether it occurred earlier there.
_SPAN_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("anchor", "<u8"),
        ("recurs", "?"),
        ("follows", "?"),
    ]
)
# Once an anchor is known to repeat, its low 32 bits are enough for a grouping key.
_GROUPING_MASK = np.uint64(0xFFFFFFFF)


class TextUnits(Protocol):
    """A batch of texts as sequences of the units that make up a window: bytes or words."""

    offsets: np.ndarray

    def values(self) -> np.ndarray:
        """Return an integer per unit. Equal units get the same value in every batch."""

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert unit ranges to byte ranges."""

    def window_classes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a small class ID per window. Within this batch, IDs match if and only if the windows do."""


class WindowMatcher(Protocol):
    """A strategy for finding duplicate windows."""

    window: int
    # Whether an earlier occurrence in the same document makes a window a duplicate.
    within_documents: bool
    # Minimum anchor length for each pass. The last one equals the window length.
    anchor_lengths: Sequence[int]

    def units(self, texts: Texts) -> TextUnits: ...

    def anchors(self, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor's 64-bit hash and position for every window of a sequence."""


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. `owners` holds the index of each range's text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans within each text, and return them in ascending order."""
        order = np.argsort(self.starts)
        text_ids = self.owners[order]
        starts = self.starts[order]
        max_ends = np.maximum.accumulate(self.ends[order])
        is_start = run_start_mask(text_ids)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        return Spans(
            text_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]
        )

    def within(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends relative to the start of each span's text."""
        return (
            self.starts - texts.offsets[self.owners],
            self.ends - texts.offsets[self.owners],
        )

    def offsets(self, texts: Texts) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(len(texts) + 1))

    def listed(self, texts: Texts) -> pa.Array:
        """Convert merged spans to a column of `SPANS_TYPE`."""
        return pa.ListArray.from_arrays(
            self.offsets(texts).astype(np.int32),
            pa.StructArray.from_arrays(self.within(texts), ["start", "end"]),
        )

    def cut_from(self, texts: Texts) -> pa.Array:
        """Return each text with these spans removed. The spans must already be merged."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_bytes = segmented_sum(self.ends - self.starts, self.offsets(texts))
        return pack_binary(
            texts.data[keep_mask], texts.offsets - lengths_to_offsets(removed_bytes)
        )


def annotate_repeats(
    docs: DataFrame,
    matcher: WindowMatcher,
    schema: str,
    build_columns: Callable[[Texts, Spans], Columns],
    bin_bytes: int = BIN_BYTES,
) -> DataFrame:
    """Add the columns that `build_columns` computes from each text and its merged duplicate spans."""
    id_col, version_col, spans_col = (
        unique_column_name(docs, name) for name in ("doc_id", "version", "spans")
    )
    repeats_df = _find_repeats(docs, matcher, bin_bytes).toDF(
        id_col, version_col, spans_col
    )
    joined_df = docs.join(
        repeats_df,
        [col("doc_id") == col(id_col), document_version_hash() == col(version_col)],
        "left",
    )
    annotated_df = with_batch_columns(
        joined_df,
        ["text", col(spans_col).alias("spans")],
        schema,
        lambda batch: build_columns(*_read_spans(batch)),
    )
    return annotated_df.drop(id_col, version_col, spans_col)


def _find_repeats(docs: DataFrame, matcher: WindowMatcher, bin_bytes: int) -> DataFrame:
    texts_df = docs.filter(isnotnull("doc_id")).select(
        "doc_id", document_version_hash().alias("version"), "text"
    )
    num_doc_bins = (
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bin_bytes + 1
    to_documents = BinRouter(_SPAN_DTYPE, itemgetter("version"), num_doc_bins)
    to_counting = BinRouter(_SPAN_DTYPE, _salted_anchor_key, num_doc_bins)

    def compute_salt_counts(segments_df: DataFrame) -> DataFrame:
        return segments_df.groupBy("bin").agg(
            ceil(F.sum("size") / bin_bytes).alias("ways")
        )

    with temporary_tables(docs.sparkSession) as materialize:
        # A span's destination depends on its batch, so a retried task must produce the same batches.
        sorted_df = texts_df.sortWithinPartitions("doc_id", "version")
        anchors_df = map_batches(
            sorted_df, PARCELS, partial(_emit_anchors, matcher, to_counting), bin_bytes
        )
        candidates_df = map_groups(
            to_counting.relayed(anchors_df),
            ["bin"],
            PARCELS,
            partial(_filter_repeated_anchors, to_documents),
        )
        candidates_df = materialize(to_documents.relayed(candidates_df))

        to_anchors = BinRouter(
            _SPAN_DTYPE,
            itemgetter("anchor"),
            (candidates_df.agg(F.sum("size")).first()[0] or 0) // bin_bytes + 1,
        )
        binned_df = texts_df.filter(col("text") != "").withColumn(
            "bin", col("version") % num_doc_bins
        )
        segments_df = materialize(
            map_cogroups(
                binned_df,
                candidates_df,
                "bin",
                PARCELS,
                partial(_attach_segment_text, to_anchors),
            )
        )

        duplicate_dfs = []
        # After the pass that uses whole windows as anchors, each task retains at most one document per window.
        for next_length in [*matcher.anchor_lengths[1:], matcher.window, None]:
            if to_anchors.stretch > 1:
                segments_df = materialize(
                    to_anchors.relayed(
                        segments_df.join(
                            materialize(compute_salt_counts(segments_df)), "bin"
                        )
                    )
                )
            skewed_bins_df = compute_salt_counts(segments_df).filter("ways > 2")
            is_last_pass = next_length is None or skewed_bins_df.isEmpty()
            salted_df = (
                segments_df.withColumn("ways", lit(1))
                if is_last_pass
                else segments_df.join(materialize(skewed_bins_df), "bin", "left")
            )
            salted_df = salted_df.fillna({"ways": 1}).withColumn(
                "salt", pmod(xxhash64("records"), "ways")
            )
            compare = partial(
                _compare_bin, matcher, next_length, to_documents, to_anchors
            )
            result_df = materialize(
                map_groups(salted_df, ["bin", "salt"], PARCELS, compare)
            )
            duplicate_dfs.append(result_df.filter(isnull("payload")))
            segments_df = result_df.filter(isnotnull("payload"))
            if is_last_pass:
                break
        schema = f"doc_id long, version long, spans {SPANS_TYPE}"
        duplicates_df = to_documents.relayed(reduce(DataFrame.union, duplicate_dfs))
        return store(
            map_groups(duplicates_df, ["bin"], schema, _collect_spans_by_document)
        )


def _emit_anchors(
    matcher: WindowMatcher, route: BinRouter, batch: pa.RecordBatch
) -> Columns:
    """Route each segment's span to its anchor's bin."""
    texts = Texts.of(batch["text"])
    spans, anchors, recurs = _split_into_segments(
        matcher, texts, matcher.anchor_lengths[0]
    )
    first_indices = _first_anchor_indices(anchors)
    records = _build_subspan_records(_build_document_records(batch), texts, spans)
    records["anchor"], records["recurs"] = anchors, recurs | (
        np.bincount(first_indices)[first_indices] > 1
    )
    records["follows"] = first_indices < np.arange(len(first_indices))
    return route.send(records)


def _salted_anchor_key(records: np.ndarray) -> np.ndarray:
    """Return partition keys, salting all but each anchor's first occurrence in the batch to avoid skew.

    One occurrence per batch is enough to detect repeats across batches.
    """
    salted_keys = mix64(((records["version"] << 32) + records["start"]).view(np.uint64))
    return np.where(records["follows"], salted_keys, records["anchor"])


def _filter_repeated_anchors(route: BinRouter, parcels: pa.Table) -> Columns:
    """Route spans whose anchor occurs more than once to their documents' bins."""
    records = unpack_records(parcels, _SPAN_DTYPE)
    first_indices = _first_anchor_indices(records["anchor"])
    candidates = records.compress(
        records["recurs"] | (np.bincount(first_indices)[first_indices] > 1)
    )
    candidates["anchor"] &= _GROUPING_MASK
    candidates["recurs"] = candidates["follows"] = False
    return route.send(candidates)


def _attach_segment_text(
    route: BinRouter, docs: pa.Table, parcels: pa.Table
) -> Columns:
    """Attach each span's text and route it back to its anchor's bin."""
    texts = Texts.of(docs["text"])
    records = unpack_records(parcels, _SPAN_DTYPE)
    combined = np.concatenate([_build_document_records(docs), records])
    doc_offsets = texts.offsets[
        first_occurrence_indices(
            factorize_rows(np.column_stack([combined["doc_id"], combined["version"]]))
        )[len(docs) :]
    ]
    return route.send(
        records,
        texts.slices(doc_offsets + records["start"], doc_offsets + records["end"]),
    )


def _compare_bin(
    matcher: WindowMatcher,
    next_length: int | None,
    to_documents: BinRouter,
    to_anchors: BinRouter,
    parcels: pa.Table,
) -> Columns:
    """Route duplicate spans to their documents and, if the bin is salted, unmatched windows to the next pass."""
    records = unpack_records(parcels, _SPAN_DTYPE)
    segments = unpack_payload(parcels, records)
    is_salted = parcels["ways"][0].as_py() > 1
    anchor_order = np.argsort(records["anchor"])
    group_offsets = run_offsets(records["anchor"][anchor_order])
    group_byte_offsets = lengths_to_offsets(np.diff(segments.offsets)[anchor_order])[
        group_offsets[:-1]
    ]

    duplicate_records = []
    unmatched_records = []
    unmatched_texts = []
    for start, end in pairwise(
        group_offsets[run_offsets(group_byte_offsets // _COMPARED_BYTES)]
    ):
        indices = anchor_order[start:end]
        indices = indices[
            np.lexsort(
                [records[name][indices] for name in ("start", "version", "doc_id")]
            )
        ]
        chunk = records.take(indices)
        texts = Texts.of(
            segments.slices(*(segments.offsets[indices + n] for n in (0, 1)))
        )
        duplicate_spans, unmatched_spans = _compare_windows(matcher, chunk, texts)
        duplicate_records.append(_build_subspan_records(chunk, texts, duplicate_spans))
        if is_salted:
            unmatched_records.append(
                _build_subspan_records(chunk, texts, unmatched_spans)
            )
            unmatched_texts.append(
                texts.slices(unmatched_spans.starts, unmatched_spans.ends)
            )
    duplicate_records = np.concatenate(duplicate_records)
    duplicate_columns = to_documents.send(duplicate_records)
    if not is_salted:
        return duplicate_columns

    texts = Texts.of(pa.concat_arrays(unmatched_texts))
    spans, anchors, _ = _split_into_segments(matcher, texts, next_length)
    records = _build_subspan_records(np.concatenate(unmatched_records), texts, spans)
    records["anchor"] = anchors & _GROUPING_MASK
    next_pass_columns = to_anchors.send(records, texts.slices(spans.starts, spans.ends))
    return [
        left + right
        for left, right in zip(duplicate_columns, next_pass_columns, strict=True)
    ]


def _compare_windows(
    matcher: WindowMatcher, records: np.ndarray, texts: Texts
) -> tuple[Spans, Spans]:
    """Return the runs of windows with and without an earlier duplicate among these segments, given in corpus order."""
    # Deduplicate the segments so that each is classified only once.
    encoded = pack_binary(texts.data, texts.offsets).dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    distinct_ids = encoded.indices.to_numpy()
    units = matcher.units(distinct)
    offsets = lengths_to_offsets(np.diff(units.offsets)[distinct_ids])
    positions = window_starts(offsets, matcher.window)
    segment_ids = offsets_to_sequence_ids(
        offsets - (matcher.window - 1) * np.arange(len(offsets))
    )
    windows = positions + (units.offsets[distinct_ids] - offsets[:-1])[segment_ids]

    if matcher.within_documents:
        doc_offsets = (
            np.cumsum(run_start_mask(records["doc_id"], records["version"])) << 32
        )
        base_offsets = doc_offsets + records["start"] - distinct.offsets[distinct_ids]
        order_keys = (
            base_offsets[segment_ids] + units.byte_ranges(windows, windows + 1)[0]
        )
    else:
        order_keys = records["doc_id"][segment_ids]
    is_duplicate = (
        order_keys[
            first_occurrence_indices(units.window_classes(windows, matcher.window))
        ]
        < order_keys
    )

    runs = run_offsets(segment_ids, is_duplicate)
    run_segment_ids = segment_ids[runs[:-1]]
    shift = (texts.offsets[:-1] - distinct.offsets[distinct_ids])[run_segment_ids]
    starts, ends = units.byte_ranges(
        windows[runs[:-1]], windows[runs[1:] - 1] + matcher.window
    )
    is_duplicate_run = is_duplicate[runs[:-1]]
    return tuple(
        Spans(run_segment_ids[mask], (starts + shift)[mask], (ends + shift)[mask])
        for mask in (is_duplicate_run, ~is_duplicate_run)
    )


def _collect_spans_by_document(parcels: pa.Table) -> Columns:
    records = unpack_records(parcels, _SPAN_DTYPE)
    text_ids = factorize_rows(
        np.column_stack([records["doc_id"], records["version"]])
    ).astype(np.int64)
    documents = records.take(np.unique(text_ids, return_index=True)[1])
    # Merge spans in a virtual offset space that reserves the maximum text length for each document.
    virtual_texts = Texts(np.empty(0, np.uint8), np.arange(len(documents) + 1) << 32)
    spans = Spans(
        text_ids,
        virtual_texts.offsets[text_ids] + records["start"],
        virtual_texts.offsets[text_ids] + records["end"],
    )
    return [
        documents["doc_id"].copy(),
        documents["version"].copy(),
        spans.merged().listed(virtual_texts),
    ]


def _build_document_records(docs: pa.RecordBatch | pa.Table) -> np.ndarray:
    records = np.zeros(len(docs), _SPAN_DTYPE)
    records["doc_id"], records["version"] = (
        docs["doc_id"].to_numpy(),
        docs["version"].to_numpy(),
    )
    return records


def _build_subspan_records(
    records: np.ndarray, texts: Texts, spans: Spans
) -> np.ndarray:
    """Build records for `spans` within the `texts` of the parent `records`."""
    subspans = records.take(spans.owners)
    subspans["start"], subspans["end"] = [
        subspans["start"] + offset for offset in spans.within(texts)
    ]
    subspans["anchor"] = 0
    return subspans


def _first_anchor_indices(anchors: np.ndarray) -> np.ndarray:
    return first_occurrence_indices(
        pa.array(np.ascontiguousarray(anchors)).dictionary_encode().indices.to_numpy()
    )


def _read_spans(batch: pa.RecordBatch) -> tuple[Texts, Spans]:
    texts = Texts.of(batch["text"])
    text_ids = offsets_to_sequence_ids(
        lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
    )
    flat_spans = batch["spans"].flatten()
    return texts, Spans(
        text_ids,
        *(
            flat_spans.field(name).to_numpy() + texts.offsets[text_ids]
            for name in ("start", "end")
        ),
    )


def _split_into_segments(
    matcher: WindowMatcher, texts: Texts, anchor_length: int
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return each segment's span, its anchor, and whether the anchor repeats within it, as in periodic text."""
    units = matcher.units(texts)
    values = units.values()
    overlap = matcher.window - 1
    chunks = [np.empty((5, 0), np.int64)]
    for base in range(0, len(values) - overlap, _STRIDE):
        hashes, positions = matcher.anchors(
            values[base : base + _STRIDE + overlap], anchor_length
        )
        is_start = run_start_mask(hashes)
        is_start[::_MAX_WINDOWS_PER_SEGMENT] = True
        is_start[
            units.offsets[
                (units.offsets >= base) & (units.offsets < base + len(hashes))
            ]
            - base
        ] = True
        first_windows = np.flatnonzero(is_start)
        last_windows = np.flatnonzero(np.roll(is_start, -1))

        text_ids = sequence_ids_at(units.offsets, base + first_windows)
        last_windows = np.minimum(
            last_windows, units.offsets[text_ids + 1] - matcher.window - base
        )
        text_ids, first_windows, last_windows = np.compress(
            first_windows <= last_windows,
            [text_ids, first_windows, last_windows],
            axis=1,
        )
        byte_ranges = units.byte_ranges(
            base + first_windows, base + last_windows + matcher.window
        )
        anchors = mix64(hashes[first_windows]).view(np.int64)
        recurs = positions[first_windows] != positions[last_windows]
        chunks.append(np.array([text_ids, *byte_ranges, anchors, recurs]))
    *spans, anchors, recurs = np.concatenate(chunks, axis=1)
    return Spans(*spans), anchors.view(np.uint64), recurs == 1
