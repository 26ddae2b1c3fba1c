"""Connected components of a graph of any size.

Each iteration labels every node with the member of its neighbourhood that has the lowest random
hash, then contracts nodes with the same label. This shrinks the graph by a constant factor whatever
its shape, so even a long chain takes few iterations (Bögeholz et al., "In-database connected
component analysis", 2020). Once the edge count fits in a single task, that task finishes in NumPy.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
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
    min_by,
    when,
    xxhash64,
)

from wardlens.operators.joins import skew_aware_join
from wardlens.session import runs_in_task
from wardlens.sources.scratch import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, group_keys: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized table mapping each ``node`` to the minimum node of its ``component``.

    ``edges`` links the integer ids ``node`` and ``other``; a self-loop declares an isolated node.
    Rows with different ``group_keys`` values belong to separate graphs, processed together.
    """
    return _compute_components(
        edges.select(*group_keys, "node", "other"),
        list(group_keys),
        edges_per_task,
        seed=0,
    )


def _compute_components(
    edges: DataFrame, group_keys: list[str], edges_per_task: int, seed: int
) -> DataFrame:
    edges = materialize(edges, "edges")
    if edges.count() <= edges_per_task:
        components = edges.groupBy(*group_keys).applyInArrow(
            _link_to_component_min, edges.schema
        )
        return materialize(
            components.withColumnRenamed("other", "component"), "components"
        )

    node_labels = materialize(_label_neighbourhoods(edges, group_keys, seed), "groups")
    labelled_edges = edges
    for endpoint, opposite in [("node", "other"), ("other", "node")]:
        endpoint_labels = node_labels.withColumnRenamed("node", endpoint)
        labelled_edges = skew_aware_join(
            labelled_edges,
            endpoint_labels,
            [*group_keys, endpoint],
            spread_by=opposite,
            sample_from=edges,
        )
        labelled_edges = labelled_edges.withColumnRenamed("name", f"{endpoint}_name")
    label_columns = ["node_name", "other_name"]
    contracted = labelled_edges.select(
        *group_keys,
        least(*label_columns).alias("node"),
        greatest(*label_columns).alias("other"),
    )
    contracted = contracted.filter(col("node") != col("other")).distinct()

    components = _compute_components(
        contracted, group_keys, edges_per_task, seed + 1
    ).withColumnRenamed("node", "name")
    members = skew_aware_join(
        node_labels, components, [*group_keys, "name"], "left", spread_by="node"
    )
    members = members.select(
        *group_keys, "node", coalesce("component", "name").alias("name")
    )
    members = materialize(members, "members")
    min_nodes = materialize(
        members.groupBy(*group_keys, "name").agg(F.min("node").alias("component")),
        "least",
    )
    labelled = skew_aware_join(
        members, min_nodes, [*group_keys, "name"], spread_by="node"
    )
    return materialize(labelled.drop("name"), "components")


def _label_neighbourhoods(
    edges: DataFrame, group_keys: list[str], seed: int
) -> DataFrame:
    hashes = {endpoint: xxhash64(endpoint, lit(seed)) for endpoint in ("node", "other")}
    min_hash_node = when(hashes["node"] <= hashes["other"], col("node")).otherwise(
        col("other")
    )
    endpoints = explode(array("node", "other")).alias("node")
    candidate_labels = edges.select(*group_keys, endpoints, min_hash_node.alias("name"))
    label_hash = xxhash64("name", lit(seed))
    return candidate_labels.groupBy(*group_keys, "node").agg(
        min_by("name", label_hash).alias("name")
    )


@runs_in_task
def _link_to_component_min(edges: pa.Table) -> pa.Table:
    """Replace a graph's edges with one per node, pointing to the minimum node of its component."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    root = min_component_labels(len(nodes), node_indices.reshape(endpoints.shape))
    template_rows = edges.take(np.zeros(len(nodes), dtype=np.int64))
    edge_columns = {"node": pa.array(nodes), "other": pa.array(nodes[root])}
    return pa.table(
        {
            name: edge_columns.get(name, template_rows[name])
            for name in edges.column_names
        }
    )


def min_component_labels(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to its component's minimum. ``edges`` has two rows."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root
