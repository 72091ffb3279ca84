"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using an LSH forest.

1. Deduplicate identical shingle sets, keeping the lowest `doc_id` as the representative.
2. Compare each representative with its longest-common-prefix neighbours in the forest. This
   connects most groups, regardless of size, with a few comparisons per document.
3. Expand the search to whole regions, but only those that still contain multiple components.
   Components with similar signatures form a neighbourhood.
4. Compare the components within each neighbourhood exhaustively.

Signatures are only used to generate candidates. Every match is verified on the full shingle sets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct
from xxhash import xxh3_128_digest

from martwright.llm.arrays import (
    Fingerprints,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    pack_binary,
    pack_rows,
    ranges,
    segmented_sum,
    unpack_binary,
)
from martwright.llm.components import (
    EDGE_SCHEMA,
    CompareFn,
    find_cross_component_edges,
    find_connected_components,
)
from martwright.llm.execution import (
    Columns,
    map_batches,
    store,
    temporary_tables,
    document_version_hash,
    unique_column_name,
)
from martwright.llm.lsh_forest import DIGIT_TYPE, LshForest, find_nearest_neighbours
from martwright.llm.texts import Texts
from martwright.operators.bitmaps import filter_by_bitmap
from martwright.operators.joins import (
    HOT_KEY_ROWS,
    HotKeys,
    find_hot_keys,
    join_on_keys,
)

# Number of shared shingles per matrix multiplication when intersecting two blocks of sets.
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A shingle is `words` consecutive words. Text is split on ASCII whitespace and only A-Z is lowercased.
    A shorter text yields one shingle, and a text without words yields none. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
        words = Texts.of(texts).lowered().words()
        widths = np.clip(words.counts(), 1, self.words)
        counts = words.counts() - widths + 1
        starts = ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        shingles = mix64(
            Fingerprints(words.hashes()).of(starts, starts + np.repeat(widths, counts))
        )
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles, offsets_to_sequence_ids(offsets))
        return shingles[distinct_mask], lengths_to_offsets(
            segmented_sum(distinct_mask, offsets)
        )

    def holds(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (left_sizes + right_sizes - overlaps)

    def links(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return the pairwise boolean match matrix for two columns of packed shingle sets."""
        left = unpack_binary(left, np.uint64)
        right = unpack_binary(right, np.uint64)
        return self.holds(
            intersection_sizes(left, right),
            np.diff(left[1])[:, None],
            np.diff(right[1]),
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest = LshForest(),
    neighbours: int = 3,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Group near-duplicates into connected components, adding `component_id`, `kept` and `n_shingles`.

    `component_id` is the smallest `doc_id` in the component, and `kept` marks that document. A text that
    is null or has no words never matches. Rows that share a `doc_id` all get the minimum component id and
    maximum shingle count across their texts. A row with a null `doc_id` is kept, with the other two columns null.

    `neighbours` (initial candidates per document) and `block_bytes` (bytes a task compares at once)
    only affect performance. See `LshForest` for the false negative probability.
    """
    members = _find_duplicate_components(
        docs, similarity, forest, neighbours, block_bytes
    )
    temp_col = unique_column_name(docs, "member")
    member = col(temp_col)
    grouped = docs.join(
        members.select(struct("*").alias(temp_col)),
        col("doc_id") == member.doc_id,
        "left",
    )
    output_cols = {"n_shingles": member.n_shingles, "component_id": member.component}
    return grouped.withColumns(
        {**output_cols, "kept": member.component.eqNullSafe(col("doc_id"))}
    ).drop(temp_col)


def remove_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest = LshForest(),
    neighbours: int = 3,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, filtering by id bitmap to avoid shuffling text."""
    members = _find_duplicate_components(
        docs, similarity, forest, neighbours, block_bytes
    )
    return filter_by_bitmap(
        docs, members.filter("component != doc_id"), "doc_id", listed=False
    )


def _find_duplicate_components(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    forest: LshForest,
    neighbours: int,
    block_bytes: int,
) -> DataFrame:
    """Return `n_shingles` and `component` for each `doc_id`."""
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", document_version_hash().alias("version"), "text"
    )
    with temporary_tables(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, similarity, forest))
        n_docs = sketches.count()
        get_hot_keys = find_hot_keys if n_docs > HOT_KEY_ROWS else lambda *_: None
        representatives = materialize(_select_representatives(sketches))
        leaves = materialize(forest.leaves(representatives, similarity.percent / 100))
        candidates = materialize(
            _with_shingle_sets(representatives, leaves, texts, similarity)
        )

        def relabel(
            df: DataFrame, label_col: str, label_mapping: DataFrame
        ) -> DataFrame:
            joined = join_on_keys(
                df,
                label_mapping.toDF(label_col, "lowest"),
                [label_col],
                hot=get_hot_keys(df, label_col),
            )
            return joined.withColumn(label_col, coalesce("lowest", label_col)).drop(
                "lowest"
            )

        def merge_within_groups(
            members: DataFrame, content_col: str, compare: CompareFn
        ) -> DataFrame:
            members = materialize(members)
            contents = candidates.select("doc_id", content_col)
            edges = materialize(
                find_cross_component_edges(
                    members,
                    contents,
                    compare,
                    block_bytes,
                    get_hot_keys(members, "group"),
                )
            )
            return find_connected_components(edges, edges.count(), materialize)

        verified_edges = _verify_candidate_pairs(
            find_nearest_neighbours(leaves, neighbours), candidates, similarity
        )
        labels = materialize(
            _labels(
                candidates,
                find_connected_components(
                    verified_edges, neighbours * n_docs, materialize
                ),
            )
        )

        regions = leaves.select(
            "doc_id",
            col("region").alias("group"),
            lit(forest.signature_bytes).alias("size"),
        )
        compare_signatures = partial(
            _signatures_match, forest.least_agreement(similarity.percent / 100)
        )
        group_mapping = merge_within_groups(
            regions.join(labels.drop("size"), "doc_id"), "signature", compare_signatures
        )
        neighbourhoods = relabel(
            labels.withColumn("group", col("component")), "group", group_mapping
        )
        labels = relabel(
            labels,
            "component",
            merge_within_groups(neighbourhoods, "shingles", similarity.links),
        )
        return store(
            _assign_components(
                sketches, representatives, labels, get_hot_keys(sketches, "digest")
            )
        )


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    common = np.intersect1d(left[0], right[0])
    counts = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    if not len(common):
        return counts
    sides = []
    for elements, offsets in (left, right):
        columns = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        is_common = common[columns] == elements
        sides.append(
            (
                len(offsets) - 1,
                offsets_to_sequence_ids(offsets)[is_common],
                columns[is_common],
            )
        )
    for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
        n_cols = min(_SHINGLE_BATCH_SIZE, len(common) - start)
        matrices = []
        for n_rows, rows, columns in sides:
            in_batch = (columns >= start) & (columns < start + n_cols)
            matrices.append(np.zeros((n_rows, n_cols), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _compute_sketches(
    texts: DataFrame, similarity: JaccardSimilarity, forest: LshForest
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.shingle_sets(batch["text"])
        digests = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        signatures = pack_rows(forest.signatures(shingles, offsets))
        return [
            batch["doc_id"],
            batch["version"],
            np.diff(offsets),
            digests,
            signatures,
        ]

    schema = (
        "doc_id long, version long, n_shingles long, digest binary, signature binary"
    )
    return map_batches(texts, schema, sketch_batch, 1 << 19)


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Select the document with the lowest `doc_id` for each distinct, non-empty shingle set."""
    first_doc = F.min(struct("doc_id", "version", "signature")).alias("first")
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )


def _with_shingle_sets(
    representatives: DataFrame,
    leaves: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Recompute shingle sets for candidate documents only.

    Most documents have no neighbours in any tree, so storing every shingle set would be wasteful.
    """

    def add_shingle_sets(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = similarity.shingle_sets(batch["text"])
        return [
            batch["doc_id"],
            batch["signature"],
            pack_binary(shingles, offsets),
            np.diff(offsets) * shingles.itemsize,
        ]

    candidates = representatives.join(leaves, "doc_id", "left_semi").withColumnRenamed(
        "version", "chosen"
    )
    # Comparing the versions by XOR keeps them out of the join key, so both joins use the same shuffle.
    with_texts = candidates.join(texts, "doc_id").filter("(version ^ chosen) = 0")
    return map_batches(
        with_texts,
        "doc_id long, signature binary, shingles binary, size long",
        add_shingle_sets,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    A document has two neighbours per tree, so these joins have no hot keys.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        (left, left_offsets), (right, right_offsets) = (
            unpack_binary(batch[f"{side}_set"], np.uint64) for side in ("one", "other")
        )
        set_pairs = zip(
            np.split(left, left_offsets[1:-1]),
            np.split(right, right_offsets[1:-1]),
            strict=True,
        )
        overlaps = np.array(
            [
                np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
                for a, b in set_pairs
            ]
        )
        is_match = similarity.holds(
            overlaps, np.diff(left_offsets), np.diff(right_offsets)
        )
        return batch.select(["one", "other"]).filter(is_match).columns

    for side in ("one", "other"):
        pairs = pairs.join(
            candidates.select("doc_id", "shingles").toDF(side, f"{side}_set"), side
        )
    return map_batches(pairs, EDGE_SCHEMA, verify_batch)


def _labels(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return each candidate's `component` and the `size` of its shingles in bytes."""
    sizes = candidates.groupBy("doc_id").agg(F.sum("size").alias("size"))
    joined = sizes.join(components, col("doc_id") == col("node"), "left")
    return joined.select(
        "doc_id", "size", coalesce("lowest", "doc_id").alias("component")
    )


def _signatures_match(
    least_agreement: int, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    left, right = (
        unpack_binary(side, DIGIT_TYPE)[0].reshape(len(side), -1)
        for side in (left, right)
    )
    return np.array(
        [
            (right == signature).sum(axis=1, dtype=np.uint16) >= least_agreement
            for signature in left
        ]
    )


def _assign_components(
    sketches: DataFrame,
    representatives: DataFrame,
    labels: DataFrame,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Assign each document to its representative's `component`."""
    component_id = coalesce("component", "doc_id").alias("lowest")
    digest_labels = representatives.join(labels, "doc_id", "left").select(
        "digest", component_id
    )
    return (
        join_on_keys(
            sketches.select("doc_id", "n_shingles", "digest"),
            digest_labels,
            ["digest"],
            hot=hot_keys,
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("lowest", "doc_id")).alias("component"),
        )
    )
