"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the lowest random priority among itself and its
neighbours. This removes a constant fraction of the nodes regardless of graph shape, so both long chains and
large stars converge in a logarithmic number of progressively smaller iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Neighbours are aggregated with ``min``, never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize, observe_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another by an edge (``a``, ``b``) with a representative node as its ``component``."""
    edges = materialize(_normalize_edges(edges), "edges")
    merge_history = []
    while True:
        merge_targets = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        merge_history.append(merge_targets)
        contracted, observation = observe_metrics(
            _normalize_edges(_relabel(edges, ["a", "b"], merge_targets)),
            edges=count("*"),
        )
        edges = materialize(contracted, "edges")
        if not observation.get["edges"]:
            break

    components = merge_history.pop()
    for merge_targets in reversed(merge_history):
        components = materialize(
            _relabel(merge_targets, ["component"], components), "components"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), name).alias("priority"), col(name).alias("node"))
        for name in "ab"
    )
    candidates = edges.select(
        least(*endpoints).alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(
    df: DataFrame, node_cols: Sequence[str], merge_targets: DataFrame
) -> DataFrame:
    """Replace nodes in ``node_cols`` with their merge targets, if any. The join is salted because high-degree nodes are hot keys."""
    relabeled = df
    for name in node_cols:
        joined = salted_lookup_join(
            relabeled, merge_targets.toDF(name, "_target"), [name], like=df
        )
        relabeled = joined.withColumn(name, coalesce("_target", name)).drop("_target")
    return relabeled
