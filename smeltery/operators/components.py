"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in the edges ``(a, b)``, where a != b.

    The label is one of the component's nodes. The graph is contracted until no edges remain: in each
    step, every node picks a leader from itself and its neighbors. Picking the minimum id collapses stars
    in one step. Picking the minimum hash shortens chains by a constant factor, which keeps the number of steps
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Leader selection uses map-side partial aggregation, and the right side of every join is materialized,
    so adaptive query execution can split the skewed partitions caused by high-degree nodes.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, step=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _deduplicate_edges(edges)

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        expanded_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = expanded_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return materialize(labels, "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    priority = "candidate" if step % 2 == 0 else f"xxhash64(candidate, {step})"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS candidate"
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(candidate, {priority}) AS leader")
        ),
        "leaders",
    )
