"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from siltline.session import configure_session
from siltline.storage.scratch import materialize

# Number of passes that use the same node ordering. The second collapses any star around a leader from the first.
PASSES_PER_SEED = 2


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(ordered.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by seeded hash (by value if ``seed`` is 0)."""
    neighbours = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    node_key, other_key = (
        f"struct(if({seed} = 0, 0, xxhash64({seed}, {col})), {col} AS node)"
        for col in ("node", "other")
    )
    return materialize(
        neighbours.groupBy("node").agg(
            expr(f"min(least({node_key}, {other_key})).node component")
        ),
        "leaders",
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label. Nodes without a label are unchanged."""
    labelled = df.join(
        labels.selectExpr(f"node AS {column}", "component AS _label"), column, "left"
    )
    return labelled.withColumn(column, coalesce("_label", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected edges (``node``, ``other``).

    Returns each non-isolated ``node`` with a representative node as its ``component``.

    Each pass contracts nodes into their leaders until no edges remain. Each new random ordering shrinks
    the graph by a constant factor on average, so even a chain needs only O(log n) passes. Edges of
    high-degree nodes are aggregated map-side and split across tasks in joins. Every pass is
    materialized, so executor loss reruns at most one pass.
    """
    configure_session(edges.sparkSession)
    edges = _normalize_edges(edges)
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(leaders_by_pass) // PASSES_PER_SEED)
        leaders_by_pass.append(leaders)
        edges = _normalize_edges(
            relabel(relabel(edges, "node", leaders), "other", leaders)
        )
    labels = (
        leaders_by_pass.pop()
        if leaders_by_pass
        else edges.withColumnRenamed("other", "component")
    )
    for leaders in reversed(leaders_by_pass):
        labels = materialize(relabel(leaders, "component", labels), "components")
    return labels
