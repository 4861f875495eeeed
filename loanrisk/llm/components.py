"""Find connected components by iterative graph contraction.

Each task finds the components of a bounded partition of the edges. A node that appears in several
partitions connects their local roots, and those edges form the much smaller graph of the next
level. Roots are chosen by a hash seeded with the level, so chains shrink geometrically and
high-degree nodes do not cause key skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import mix64
from loanrisk.session import ship_library, checkpoint_to_parquet


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` in the edges (``node``, ``other``) to its component's arbitrary ``root``."""
    ship_library(edges.sparkSession)
    levels = []
    while True:
        edges = checkpoint_to_parquet(edges.select("node", "other").distinct(), "links")
        num_partitions = math.ceil(edges.count() / links_per_task)
        edges = (
            edges.repartitionByRange(num_partitions, "other", "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        local_roots = edges.mapInArrow(
            partial(_contract_edges, len(levels)), "node long, root long"
        )
        roots = checkpoint_to_parquet(local_roots, "local-roots")
        if num_partitions <= 1:
            break
        parents = checkpoint_to_parquet(
            roots.groupBy("node").agg(F.min("root").alias("other")), "parents"
        )
        root_edges = roots.join(parents, "node").where(F.col("root") != F.col("other"))
        edges = root_edges.select(F.col("root").alias("node"), "other")
        levels.append(parents)
    for parents in reversed(levels):
        joined = parents.join(roots.withColumnRenamed("node", "other"), "other", "left")
        roots = checkpoint_to_parquet(
            joined.select("node", F.coalesce("root", "other").alias("root")), "roots"
        )
    return roots


def _contract_edges(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        _, first_indices, local_ids = np.unique(
            mix64(mix64(endpoints) + level), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_local_roots(*local_ids.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
