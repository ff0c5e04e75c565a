"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020).

Each pass maps every node to the node with the lowest random priority in its partition-local
components, then contracts the links. On any graph, a pass is expected to eliminate at least a quarter
of the nodes, so a chain of any length converges in a logarithmic number of passes. Links are hashed
into evenly sized, bounded partitions, so high-degree nodes and giant components cannot overload a task.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmweld.sources.workspace import materialize

LINKS_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Assign each linked ``node`` a ``component``, the id of that component's representative node.

    ``links`` has two bigint columns. Self-loops are ignored.
    """
    links = _deduplicate_links(links)
    mappings = []
    while num_links := links.count():
        num_partitions = math.ceil(num_links / links_per_task)
        partitioned = (
            links.coalesce(1)
            if num_partitions == 1
            else links.repartition(num_partitions, "a", "b")
        )
        mappings.append(
            materialize(_select_representatives(partitioned, seed=len(mappings)))
        )
        if num_partitions == 1:
            break
        links = _deduplicate_links(
            _remap_to_representatives(
                _remap_to_representatives(links, "a", mappings[-1]), "b", mappings[-1]
            )
        )

    components = mappings.pop() if mappings else links.toDF("node", "leader")
    for mapping in reversed(mappings):
        components = materialize(
            _remap_to_representatives(mapping, "leader", components)
        )
    return components.toDF("node", "component")


def _deduplicate_links(links: DataFrame) -> DataFrame:
    edges = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _remap_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives. AQE handles skew from high-degree nodes."""
    joined = df.join(mapping.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _select_representatives(links: DataFrame, seed: int) -> DataFrame:
    # Multiplying by an odd number permutes the 64-bit integers, so priorities never tie.
    multiplier = random.Random(seed).getrandbits(63) | 1

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        priorities, first_indices, ranks = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(priorities))
        a, b = ranks.reshape(2, -1)
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        yield pa.record_batch(
            [nodes, nodes[parent], priorities[parent]],
            names=["node", "leader", "priority"],
        )

    candidates = links.mapInArrow(
        find_local_representatives, "node bigint, leader bigint, priority bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "priority").alias("leader")
    )
