"""Connected components by randomised contraction.

Each iteration draws a new random node order. Every node picks the first among itself and its
neighbours as its leader, and the graph is contracted onto the leaders. The graph shrinks by a
constant factor regardless of topology, so even a long chain takes a logarithmic number of
progressively smaller iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration is materialized in the shared scratch directory, which
truncates lineage and makes recovery from executor loss cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, min_by

from ledgerline.functions import Draws
from ledgerline.operators.skew import HotKeys, find_hot_keys, salted_join
from ledgerline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum node id) and the component's `size`.

    `edges` has the columns `node` and `neighbour`. Self-loops are ignored.
    """
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    hot_labels = find_hot_keys(labels, ["label"])
    return salted_join(
        labels, components, hot_labels, "inner", spread_by=["node"]
    ).drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `label` that uniquely identifies its component.

    `edges` has the columns `node` and `neighbour`. Self-loops are ignored.
    """
    symmetric_edges = edges.filter("node != neighbour").selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return _label_components(materialize(symmetric_edges.distinct(), "edges"), depth=0)


def _label_components(edges: DataFrame, depth: int) -> DataFrame:
    leaders = (
        edges.select("node", explode(array("node", "neighbour")).alias("choice"))
        .groupBy("node")
        .agg(
            min_by("choice", Draws(depth, "choice").priority("leader")).alias("leader")
        )
    )
    leaders = materialize(leaders, "leaders")
    hubs = find_hot_keys(edges, ["node"])
    contracted = _relabel_and_reverse_edges(
        _relabel_and_reverse_edges(edges, leaders, hubs), leaders, hubs
    )
    contracted = materialize(contracted.filter("node != neighbour"), "edges")
    if contracted.isEmpty():
        return leaders.withColumnRenamed("leader", "label")

    # Only high-degree nodes can be the leader of many nodes, so the same hot keys apply here.
    members = leaders.selectExpr("node AS follower", "leader AS node")
    leader_labels = _label_components(contracted, depth + 1)
    labelled_df = salted_join(
        members, leader_labels, hubs, "left", spread_by=["follower"]
    )
    labels = labelled_df.selectExpr(
        "follower AS node", "coalesce(label, node) AS label"
    )
    return materialize(labels, "labels")


def _relabel_and_reverse_edges(
    edges: DataFrame, leaders: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Replace each edge's source node with its leader, then reverse and deduplicate the edges."""
    joined_df = salted_join(edges, leaders, hubs, "inner", spread_by=["neighbour"])
    return joined_df.selectExpr("neighbour AS node", "leader AS neighbour").distinct()
