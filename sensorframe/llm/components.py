"""Connected components by randomized contraction.

Edges are hashed evenly into partitions of bounded size, regardless of node degree, and each partition computes its
local components. Each node then picks one of its local roots by random priority, and nodes with the same root are
merged. This shrinks the graph by a constant factor in each round.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.frames import checkpoint_and_release
from sensorframe.operators.skew import lookup_join, with_group_totals

EDGES_PER_PARTITION = 1 << 20


def connected_components(
    links: DataFrame, *, links_per_slice: int = EDGES_PER_PARTITION, seed: int = 0
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node id reachable from it.

    ``links`` is an edge list with two integer columns. Self-loops and edges with a null endpoint are ignored, and
    duplicate edges do not affect the result.
    """
    links = checkpoint_and_release(
        links.toDF("a", "b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .where("a != b")
    )
    n_partitions = max(1, math.ceil(links.count() / links_per_slice))
    partitioned = links.withColumn(
        "slice", F.pmod(F.xxhash64(F.lit(seed), "a", "b"), n_partitions)
    )
    local_roots = partitioned.groupBy("slice").applyInArrow(
        _local_components, "node bigint, component bigint"
    )
    if n_partitions == 1:
        return local_roots

    roots = local_roots.groupBy("node").agg(
        F.min_by("component", F.xxhash64(F.lit(seed), "component")).alias("root")
    )
    groups = with_group_totals(
        checkpoint_and_release(roots),
        ["root"],
        F.min("node").alias("leader"),
        spread_by=["node"],
    )
    leaders = checkpoint_and_release(groups.select("node", "leader"))
    for endpoint, other_endpoint in ("ab", "ba"):
        joined = lookup_join(
            links,
            leaders.toDF(endpoint, "leader"),
            [endpoint],
            spread_by=[other_endpoint],
        )
        links = joined.select(F.col("leader").alias(endpoint), other_endpoint)
    contracted = links.select(F.least("a", "b"), F.greatest("a", "b")).distinct()
    leader_components = connected_components(
        contracted, links_per_slice=links_per_slice, seed=seed + 1
    )
    resolved = lookup_join(
        leaders,
        leader_components.toDF("leader", "component"),
        ["leader"],
        "left",
        spread_by=["node"],
    )
    return resolved.select("node", F.coalesce("component", "leader").alias("component"))


def _local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[parent]})
