"""An LSH forest over MinHash signatures, stored as sorted tables.

Based on Bawa, Condie and Ganesan, "LSH Forest: self-tuning indexes for similarity search" (2005). Each
tree labels a set with a few MinHash digits, and two sets match on a digit with probability equal to their
Jaccard similarity. Sorting the labels gives the leaf order of the prefix tree, so each set is adjacent to
its longest-prefix match. Common prefixes are long in dense regions and short in sparse ones.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    lpad,
    row_number,
    sequence,
    substring,
    unhex,
)

from martwright.llm.arrays import GOLDEN_GAMMA, mix64, unpack_binary
from martwright.llm.execution import Columns, map_batches

DIGIT_TYPE = np.uint16


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of `trees` prefix trees, each with labels of `depth` digits.

    `miss_chance` bounds two false-negative probabilities for a pair at the similarity threshold: sharing
    no region, and matching on too few signature digits. Both drop quickly as similarity increases.
    """

    trees: int = 40
    depth: int = 10
    miss_chance: float = 1e-6

    @property
    def signature_bytes(self) -> int:
        return self.trees * self.depth * DIGIT_TYPE().itemsize

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of concatenated MinHash labels per set of 64-bit hashes. Empty sets get all zeros."""
        n_digits = self.trees * self.depth
        multipliers = (
            mix64(np.arange(1, n_digits + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        nonempty = np.flatnonzero(np.diff(offsets))
        # Odd multipliers permute the odd integers, mapping each to any odd value with equal probability.
        starts = offsets[nonempty]
        values = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(offsets) - 1, n_digits), DIGIT_TYPE)
        signatures[nonempty] = (np.array(min_hashes).T >> 1).astype(DIGIT_TYPE)
        return signatures

    def region_depth(self, similarity: float) -> int:
        """Return the longest prefix length that sets of this similarity share in some tree, within `miss_chance`."""
        for depth in range(self.depth, 0, -1):
            if (1 - similarity**depth) ** self.trees <= self.miss_chance:
                return depth
        raise ValueError(
            f"A similarity of {similarity} needs more than {self.trees} trees"
        )

    def least_agreement(self, similarity: float) -> int:
        """Return a lower bound on matching signature digits for sets of this similarity, within `miss_chance`."""
        n_digits = self.trees * self.depth
        if similarity == 1:
            return n_digits

        def binomial_pmf(n_matches: int) -> float:
            log_coefficient = (
                lgamma(n_digits + 1)
                - lgamma(n_matches + 1)
                - lgamma(n_digits - n_matches + 1)
            )
            return exp(
                log_coefficient
                + n_matches * log(similarity)
                + (n_digits - n_matches) * log(1 - similarity)
            )

        return sum(
            cdf <= self.miss_chance
            for cdf in accumulate(map(binomial_pmf, range(n_digits)))
        )

    def leaves(self, signatures: DataFrame, similarity: float) -> DataFrame:
        """Sort the labels from a table of `doc_id` and `signature`, and return the leaves that may have neighbours.

        Each row represents a `doc_id` in one tree, with its `region` (its subtree at `region_depth`),
        its `neighbour` (the longest-prefix match in that region, if known) and the `depth` of their
        common prefix. Ties between equal labels are broken differently in each tree, and equal labels
        may span many partitions.
        """
        width = self.signature_bytes // self.trees
        tree = col("tree")
        label = concat(
            unhex(lpad(F.hex(tree), 4, "0")),
            substring("signature", tree * width + 1, width),
        )
        labels = signatures.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        labels = labels.select("doc_id", label.alias("label"))
        sort_keys = ["label", F.hash("label", "doc_id")]
        sorted_labels = labels.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = "doc_id long, region long, neighbour long, depth long"
        return map_batches(
            sorted_labels, schema, partial(_scan_leaves, self.region_depth(similarity))
        )


def find_nearest_neighbours(leaves: DataFrame, k: int) -> DataFrame:
    """Return distinct (`one`, `other`) pairs of each document and its top `k` neighbours by depth across trees."""
    depths = (
        leaves.dropna()
        .groupBy("doc_id", "neighbour")
        .agg(F.max("depth").alias("depth"), count("*").alias("n"))
    )
    depth_window = Window.partitionBy("doc_id").orderBy(
        desc("depth"), desc("n"), F.hash("doc_id", "neighbour")
    )
    nearest = depths.withColumn("rank", row_number().over(depth_window)).filter(
        col("rank") <= k
    )
    id_columns = ("doc_id", "neighbour")
    return nearest.select(
        least(*id_columns).alias("one"), greatest(*id_columns).alias("other")
    ).distinct()


def _scan_leaves(region_depth: int, batch: pa.RecordBatch) -> Columns:
    doc_ids = batch["doc_id"].to_numpy()
    # The first digit is the tree index.
    labels = unpack_binary(batch["label"], DIGIT_TYPE)[0].reshape(len(batch), -1)
    prefix_lengths = (
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    )
    prev_depths = np.append(0, prefix_lengths)
    next_depths = np.append(prefix_lengths, 0)
    depths = np.maximum(prev_depths, next_depths)
    neighbours = np.where(
        prev_depths >= next_depths, np.roll(doc_ids, 1), np.roll(doc_ids, -1)
    )

    is_candidate = depths >= region_depth
    # Always keep the first and last rows, which may have neighbours in another batch.
    is_candidate[[0, -1]] = True
    regions = np.zeros(is_candidate.sum(), np.uint64)
    for digits in labels[is_candidate, : region_depth + 1].T:
        regions = mix64(regions + GOLDEN_GAMMA + digits)
    known_neighbours = pa.array(
        neighbours[is_candidate], mask=depths[is_candidate] < region_depth
    )
    return [
        doc_ids[is_candidate],
        regions.view(np.int64),
        known_neighbours,
        depths[is_candidate],
    ]
