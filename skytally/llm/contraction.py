"""Connected components by local contractions (Łącki, Mirrokni and Włodarczyk, 2018).

Each node is merged into the node with the lowest random priority among itself and its neighbours.
This shrinks the graph by a constant factor, using only aggregations and joins that tolerate skew
from high-degree nodes. The remaining graph is contracted again until it fits in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from skytally.llm.staging import Stored, attach, materialize

_MAX_SINGLE_TASK_EDGES = 2**19


def connected_components(
    links: DataFrame,
    max_single_task_edges: int = _MAX_SINGLE_TASK_EDGES,
    iteration: int = 0,
) -> Stored:
    """Label each `node` in the (`one`, `other`) edge list with its `component`, a member's id."""
    adjacency_df = links.selectExpr(
        "stack(4, one, one, one, other, other, one, other, other)"
    )
    priority = xxhash64("neighbour", lit(iteration))
    by_node = adjacency_df.toDF("node", "neighbour").groupBy("node")
    leaders = materialize(
        by_node.agg(min_by("neighbour", priority).alias("leader")), "leaders"
    )
    contracted_edges = materialize(
        links.transform(attach, leaders.select(one="node", first="leader"), ["one"])
        .transform(attach, leaders.select(other="node", second="leader"), ["other"])
        .where("first != second")
        .selectExpr("least(first, second) AS one", "greatest(first, second) AS other")
        .distinct(),
        "contracted",
    )
    if not contracted_edges.count:
        return leaders.select("node", component="leader")
    if contracted_edges.count > max_single_task_edges:
        leader_components = connected_components(
            contracted_edges.rows, max_single_task_edges, iteration + 1
        )
    else:
        components_df = contracted_edges.rows.groupBy().applyInArrow(
            _find_components_locally, "node bigint, component bigint"
        )
        leader_components = materialize(components_df, "merged")
    labels_df = attach(
        leaders.rows,
        leader_components.select("component", leader="node"),
        ["leader"],
        "left",
    )
    return materialize(
        labels_df.selectExpr("node", "nvl(component, leader) AS component"),
        "components",
    )


def _find_components_locally(links: pa.Table) -> pa.Table:
    """Run union-find: link roots to lower ones and compress paths until no edge spans two trees."""
    endpoints = np.stack([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "component": nodes[roots]})
