"""Build connected components of documents without enumerating all pairs within a component."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    concat,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.execution import Columns, MaterializeFn, map_groups
from martwright.operators.components import with_component
from martwright.operators.joins import HotKeys, join_on_keys

EDGE_SCHEMA = "one long, other long"

_EDGES_PER_TASK = 1 << 20
# Minimum size a member contributes to a block, which bounds the number of pairs in a tile.
_MIN_MEMBER_BYTES = 2048

# Takes the contents of the left and right members and returns a boolean matrix of matching pairs.
CompareFn = Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]


def compute_spanning_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce the edges to one star per connected component, linking each other node to the smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root = roots != np.arange(len(nodes))
    return [nodes[non_root], nodes[roots[non_root]]]


def find_connected_components(
    edges: DataFrame,
    max_edges: int,
    materialize: MaterializeFn,
    links_per_task: int = _EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root `node` to the `lowest` node in its connected component.

    `edges` has `EDGE_SCHEMA` and at most `max_edges` rows. The edges are first hashed into bounded-size buckets
    and reduced to stars within each task, so the iterative algorithm only resolves paths that span buckets.
    """
    n_buckets = max_edges // links_per_task + 1
    bucketed = edges.withColumn("share", pmod(xxhash64("one", "other"), lit(n_buckets)))
    star_edges = materialize(
        map_groups(
            bucketed,
            ["share"],
            EDGE_SCHEMA,
            lambda b: compute_spanning_edges(b[0].to_numpy(), b[1].to_numpy()),
        )
    )
    if n_buckets > 1:
        nodes = star_edges.select(
            explode(array("one", "other")).alias("node")
        ).distinct()
        star_edges = materialize(
            with_component(nodes, "node", star_edges).filter("node != component")
        )
    return star_edges.toDF("node", "lowest")


def find_cross_component_edges(
    members: DataFrame,
    contents: DataFrame,
    compare: CompareFn,
    block_bytes: int,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) that connect components whose members `compare` matches within a group.

    `members` has `group`, `doc_id`, `component` and the `size` of the document's binary `contents`.
    Members of a group's largest component needn't be compared with each other, so a group dominated by
    one component is cheap. The members outside it are split into row blocks, and the whole group into
    column blocks. A tile pairs one block of each and emits at most one edge per component in it.
    """
    component_sizes = members.groupBy("group", "component").agg(
        F.sum(greatest("size", lit(_MIN_MEMBER_BYTES))).alias("size"),
        bit_xor(xxhash64("doc_id")).alias("who"),
    )
    layout = struct(
        "group",
        F.max(struct("size", "component")).component.alias("largest"),
        ceil((F.sum("size") - F.max("size")) / block_bytes).alias("rows"),
        ceil(F.sum("size") / block_bytes).alias("columns"),
    )
    multi_component_groups = (
        component_sizes.groupBy("group")
        .agg(layout.alias("layout"), bit_xor("who").alias("who"))
        .filter("layout.rows > 0")
    )
    # Deduplicate groups that have identical members.
    layouts = (
        multi_component_groups.groupBy("who")
        .agg(F.min("layout").alias("layout"))
        .select("layout.*")
    )
    members_with_layout = join_on_keys(
        members, layouts, ["group"], "inner", hot=hot_keys
    )
    members_with_layout = members_with_layout.join(
        contents.toDF("doc_id", "content"), "doc_id"
    )

    def compare_tile(tile: pa.Table) -> Columns:
        is_left = tile["is_left"].to_numpy()
        components = tile["component"].to_numpy()
        if is_left.all() or not is_left.any():
            return [[], []]
        left, right = np.nonzero(
            compare(tile["content"].filter(is_left), tile["content"].filter(~is_left))
        )
        return compute_spanning_edges(
            components[is_left][left], components[~is_left][right]
        )

    tiled = members_with_layout.select(
        "group", "component", "content", inline(_assign_tiles())
    )
    return map_groups(tiled, ["group", "row", "column"], EDGE_SCHEMA, compare_tile)


def _assign_tiles() -> Column:
    """Assign each member to the right side of one column of its group's tiles.

    Members outside the largest component are also assigned to the left side of one row.
    """

    def make_tile(row: Column, column: Column, is_left: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_left).alias("is_left")
        )

    member_row, member_column = (
        pmod(xxhash64("doc_id"), count_col) for count_col in ("rows", "columns")
    )
    rows, columns = (
        sequence(lit(0), col(count_col) - 1) for count_col in ("rows", "columns")
    )
    right_tiles = transform(rows, lambda row: make_tile(row, member_column, False))
    left_tiles = transform(columns, lambda column: make_tile(member_row, column, True))
    return when(col("component") == col("largest"), right_tiles).otherwise(
        concat(left_tiles, right_tiles)
    )
