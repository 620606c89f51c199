"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from logsluice.operators.joins import adaptive_lookup_join, salted_join
from logsluice.storage import materialize


def resolve_trees(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Find each ``node``'s ``root`` and ``depth``, and sum ``weight_cols`` over its subtree.

    A node whose ``parent`` is null or unknown is a root; an unknown parent also marks it
    ``orphaned``. Nodes in or descended from a cycle get nulls.

    Uses pointer doubling. After iteration k, a node's ``top`` is its ancestor 2^k levels up, or its
    root if that is closer, and its weights include all descendants fewer than 2^k levels down.
    """
    parent_lookup = nodes.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    has_parent = col("has_parent").isNotNull()
    state = salted_join(nodes, parent_lookup, on=["parent"], spread_by=["node"]).select(
        "node",
        (col("parent").isNotNull() & ~has_parent).alias("orphaned"),
        when(has_parent, col("parent")).otherwise(col("node")).alias("top"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("rooted"),
        *weight_cols,
    )
    prev_n_unresolved = None
    while True:
        state = materialize(state, "tree-pass")
        n_unresolved = state.filter(~col("rooted")).count()
        if n_unresolved in (
            0,
            prev_n_unresolved,
        ):  # No progress means only cycles remain
            break
        state = _pointer_jump(state, weight_cols)
        prev_n_unresolved = n_unresolved
    output_cols = {
        "root": "top",
        "depth": "depth",
        **{name: name for name in weight_cols},
    }
    return state.select(
        "node",
        "orphaned",
        *[
            when(col("rooted"), col(source)).alias(name)
            for name, source in output_cols.items()
        ],
    )


def _pointer_jump(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    unresolved = state.filter(~col("rooted"))
    pointers = state.select("node", struct("top", "depth", "rooted")).toDF("top", "up")
    advanced = salted_join(unresolved, pointers, on=["top"], spread_by=["node"]).select(
        "node",
        "orphaned",
        "up.top",
        (col("depth") + col("up.depth")).alias("depth"),
        "up.rooted",
        *weight_cols,
    )
    propagated_weights = unresolved.select(col("top").alias("node"), *weight_cols)
    return (
        state.filter("rooted")
        .unionByName(advanced)
        .unionByName(propagated_weights, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("orphaned", "top", "depth", "rooted")
            ],
            *[F.sum(name).alias(name) for name in weight_cols],
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``'s representative.

    Each iteration contracts the graph by mapping every node to the node with the smallest hash
    among itself and its neighbors, which halves a path and collapses a star to a single node. Once
    no edges remain, the mappings are composed from the last iteration back to the first.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(
                _min_neighbor_mapping(edges, seed=len(mappings)), "component-moves"
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "component-links")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel_nodes(mapping, labels, "component"), "component-labels"
        )
    return labels


def _min_neighbor_mapping(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least")["end"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        _relabel_nodes(edges, mapping, "a", "b")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their targets in ``mapping``, if they have one."""
    result = df.withColumn("spread", xxhash64(*df.columns))
    for column in columns:
        result = adaptive_lookup_join(
            result, mapping.toDF(column, "target"), on=[column], spread_by=["spread"]
        )
        result = result.withColumn(column, coalesce("target", column)).drop("target")
    return result.select(*df.columns)
