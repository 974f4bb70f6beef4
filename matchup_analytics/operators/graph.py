"""Connected components of an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-ranked
node known to be connected to it, and ranks are randomised on every iteration. The edge count never grows and
the expected number of iterations is logarithmic, regardless of graph diameter. Each task first contracts
the edges in its own partition, so the algorithm finishes once all remaining edges fit in one task.
Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from matchup_analytics.operators.hot_keys import prepare_for_skew_join
from matchup_analytics.runtime import register_module_by_value, snapshot

register_module_by_value(__name__)

# Maximum number of edges that a task buffers in memory.
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame,
    within: Sequence[str] = (),
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return one row per distinct endpoint (``node`` or ``other``), with its component's representative as ``leader``.

    Components are computed separately for each group of the ``within`` columns. Endpoints must not be null.
    """
    contract_edges = partial(
        _contract_partition_edges, within=list(within), limit=max_edges_in_memory
    )
    merge_history = []
    for iteration in count():
        edges = snapshot(edges.select(*within, "node", "other"))
        is_last_iteration = edges.count() <= max_edges_in_memory
        undirected_edges = edges.selectExpr(
            *within, "least(node, other) AS node", "greatest(node, other) AS other"
        )
        partitioned_edges = (
            undirected_edges.coalesce(1)
            if is_last_iteration
            else undirected_edges.distinct()
        )
        ranked_edges = partitioned_edges.withColumns(
            {
                f"{endpoint}_rank": xxhash64(endpoint, lit(iteration))
                for endpoint in ("node", "other")
            }
        )
        roots = snapshot(
            ranked_edges.mapInPandas(
                contract_edges, ranked_edges.drop("node_rank").schema
            )
        )
        if is_last_iteration:
            break
        leaders = roots.groupBy(*within, "node").agg(
            F.min(struct("other_rank", "other"))["other"].alias("leader")
        )
        merge_history.append(leaders)
        edges = (
            roots.join(leaders, [*within, "node"])
            .join(
                leaders.withColumnsRenamed({"node": "other", "leader": "other_leader"}),
                [*within, "other"],
            )
            .where("leader <> other_leader")
            .selectExpr(*within, "leader AS node", "other_leader AS other")
        )

    components = roots.selectExpr(*within, "node", "other AS leader")
    for previous_leaders in reversed(merge_history):
        final_leaders = components.selectExpr(
            *within, "node AS leader", "leader AS final"
        )
        components = previous_leaders.join(
            final_leaders, [*within, "leader"], "left"
        ).selectExpr(*within, "node", "coalesce(final, leader) AS leader")
    return components


def with_component_minimum(
    components: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Add the ``minimum`` of ``column`` over each node's component. An isolated node is its own component."""
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    minima = labelled_nodes.groupBy("leader").agg(F.min(column).alias("minimum"))
    return labelled_nodes.join(prepare_for_skew_join(minima, "leader"), "leader").drop(
        "leader"
    )


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of a union-find forest that maps each index to the lowest index in its component."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_partition_edges(
    batches: Iterator[pd.DataFrame], within: list[str], limit: int
) -> Iterator[pd.DataFrame]:
    """Contract a partition's edges in chunks, linking each node to the lowest-ranked node in its local component."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffer and buffered_rows + len(batch) > limit:
            yield _map_nodes_to_roots(pd.concat(buffer), within)
            buffer, buffered_rows = [], 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield _map_nodes_to_roots(pd.concat(buffer), within)


def _map_nodes_to_roots(edges: pd.DataFrame, within: list[str]) -> pd.DataFrame:
    columns = ["rank", "node", *within]
    endpoints = pd.concat(
        edges[[f"{endpoint}_rank", endpoint, *within]].set_axis(columns, axis=1)
        for endpoint in ("node", "other")
    )
    node_indices = endpoints.groupby(columns).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    roots = nodes.iloc[merge_roots(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return nodes[[*within, "node"]].assign(
        other=roots["node"].to_numpy(), other_rank=roots["rank"].to_numpy()
    )
