"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the smallest hash, which removes a constant
fraction of the nodes regardless of path length (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). An iteration is one aggregation and two joins, so the edges of a
high-degree node are never collected into a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage, stage_with_metrics

# At or below this edge count, union-find in a single task is faster than further contraction.
FINISHING_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int | None = None
) -> DataFrame:
    """Return the ``component`` label of each ``node``, given edges with string endpoints ``a`` and ``b``.

    Each label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    return _contract_graph(
        edges, FINISHING_EDGES if max_local_edges is None else max_local_edges, seed=0
    )


def find_cycles(steps: DataFrame) -> DataFrame:
    """Return the ``cycle`` label of each ``id``, given integer edges from ``id`` to ``next``.

    Each label is one of the cycle's ids. Every batch first collapses its own edges into chains, and
    only open chains go through graph contraction. Co-locating a cycle's rows is therefore faster,
    but cycle membership does not depend on partitioning.
    """
    labelled = steps.select("id", "next").mapInArrow(
        _label_chains, "id bigint, chain bigint, exit bigint"
    )
    chains = stage(labelled, "chains")
    exits = chains.filter("exit IS NOT NULL").selectExpr(
        "exit AS id", "string(chain) AS a"
    )
    components = connected_components(
        exits.join(chains.selectExpr("id", "string(chain) AS b"), "id")
    )
    labels = components.selectExpr(
        "bigint(node) AS chain", "bigint(component) AS cycle"
    )
    return chains.join(labels, "chain", "left").selectExpr(
        "id", "coalesce(cycle, chain) AS cycle"
    )


def _label_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the chains in each batch using pointer jumping.

    A closed chain is labelled with its minimum id. An open chain is labelled with its last id,
    whose ``exit`` is the successor outside the batch.
    """
    for batch in batches:
        next_indices = pc.index_in(batch["next"], batch["id"])
        min_ids = batch["id"].to_numpy()
        pointers = pc.coalesce(next_indices, np.arange(len(batch))).to_numpy()
        for _ in range(len(batch).bit_length()):
            min_ids = np.minimum(min_ids, min_ids[pointers])
            pointers = pointers[pointers]
        exits = pc.if_else(next_indices.is_null(), batch["next"], None)
        yield pa.record_batch(
            {"id": batch["id"], "chain": min_ids[pointers], "exit": exits}
        )


def _contract_graph(edges: DataFrame, max_local_edges: int, seed: int) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, metrics = stage_with_metrics(
        undirected.distinct(), "edges", edges="count(*)"
    )
    if metrics["edges"] <= max_local_edges:
        return edges.coalesce(1).mapInArrow(
            _union_find, "node string, component string"
        )

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least(struct(xxhash64({seed}, a) AS draw, a AS leader),"
        f" struct(xxhash64({seed}, b) AS draw, b AS leader)) AS candidate",
    )
    leaders = stage(
        candidates.groupBy("node").agg(*aliased_exprs(leader="min(candidate).leader")),
        "leaders",
    )
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components = _contract_graph(
        edges, max_local_edges, seed + 1
    ).withColumnRenamed("node", "leader")
    labels = null_safe_join(leaders, leader_components, ["leader"])
    return stage(
        labels.selectExpr("node", "coalesce(component, leader) AS component"),
        "components",
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    if nodes:
        yield pa.record_batch(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )
