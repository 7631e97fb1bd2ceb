"""Connected components of IDs that are transitively linked by shared values.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count is roughly logarithmic in the length of the longest path, and
the number of edges never exceeds the initial count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import skew_aware_join
from starledger.runtime.scratch import materialize


def link_by_shared_values(
    df: DataFrame, id_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Build an edge from each ID (``child``) to the minimum ID sharing its join keys (``parent``).

    A group of n IDs yields n - 1 edges, giving the same connectivity as linking every pair.
    """
    groups_df = (
        df.groupBy(*join_keys)
        .agg(F.min(id_col).alias("parent"), F.max(id_col).alias("_greatest"))
        .filter(F.col("parent") < F.col("_greatest"))
        .drop("_greatest")
    )
    edges = skew_aware_join(
        df, groups_df, join_keys, "inner", where=F.col(id_col) > F.col("parent")
    )
    return edges.withColumnRenamed(id_col, "child")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to the minimum ID in its component, returned as ``parent``.

    That root ID is the only node in the component that does not appear as a ``child``.
    """
    child, parent = F.col("child"), F.col("parent")
    oriented_edges = edges.filter(child != parent).select(
        F.greatest(child, parent).alias("child"), F.least(child, parent).alias("parent")
    )
    edges = materialize(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_compress_paths(materialize(_merge_parents(edges))))
    return edges


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        skew_aware_join(edges, min_parents, ["child"])
        .select(new_child, "least")
        .toDF("child", "parent")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF("parent", "least")
    joined_df = skew_aware_join(edges, min_parents, ["parent"])
    return joined_df.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints_df = edges.unpivot([], ["child", "parent"], "role", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or(F.col("role") == "child").alias("is_child"),
        F.count("*").alias("links"),
    )
    return degrees_df.filter(F.col("is_child") & (F.col("links") > 1)).isEmpty()
