"""Connected components, for grouping transitively linked records.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Paths shrink geometrically, the number of edges never grows, and a component never
has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least, when

from martwright.columns import col, cols
from martwright.operators.joins import HotKeys, find_hot_keys, join_on_keys
from martwright.operators.shaping import explode_entries
from martwright.runtime import materialize


def build_star_edges(
    df: DataFrame, node_column: str, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Build an edge from each node to the minimum node with the same `keys`, avoiding pairwise edges."""
    min_nodes_df = (
        df.groupBy(cols(keys))
        .agg(
            F.min(col(node_column)).alias("_lowest"),
            F.max(col(node_column)).alias("_highest"),
        )
        .filter(F.col("_lowest") != F.col("_highest"))
    )
    return join_on_keys(df, min_nodes_df, keys, "inner", hot=hot).select(
        col(node_column), "_lowest"
    )


def with_component(
    df: DataFrame, node_column: str, edges_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `component`, the minimum node in each row's connected component. `edges_df` has two node columns."""
    roots_df = _find_component_roots(edges_df).toDF(node_column, "component")
    labeled_df = join_on_keys(df, roots_df, [node_column], hot=hot)
    return labeled_df.withColumn("component", coalesce("component", col(node_column)))


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each connected `node` to its component's minimum node as `parent`. Roots have no row of their own."""
    src, dst = F.col("one"), F.col("other")
    directed_df = edges_df.toDF("one", "other").filter(src != dst)
    directed_df = directed_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        hot = find_hot_keys(edges_df, "node", "parent")
        edges_df = materialize(_merge_parents(_compress_paths(edges_df, hot), hot))
    return edges_df


def _find_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _compress_paths(edges_df: DataFrame, hot: HotKeys) -> DataFrame:
    grandparents_df = _find_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = join_on_keys(edges_df, grandparents_df, ["parent"], hot=hot)
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _merge_parents(edges_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    joined_df = join_on_keys(
        edges_df, _find_min_parents(edges_df), ["node"], "inner", hot=hot
    )
    child = when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        explode_entries(
            {"end": F.col(end), "is_child": end == "node"} for end in ("node", "parent")
        )
    )
    has_extra_edges = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
