"""Connected components by randomised contraction.

Each iteration maps every node to the locally reachable node with the lowest random priority and
relabels the edges to match. The graph shrinks by a constant fraction per iteration, so even a long
chain converges in a logarithmic number of iterations, and converged components drop out. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). This
implementation considers all nodes reachable within a partition, not just direct neighbours, which
eliminates most iterations.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.operators.joins import lookup
from tidyforce.sources.workspace import store

# Limits task memory to two million edges at the default Arrow batch size.
_BATCHES_PER_CHUNK = 200

Batches = Iterator[pa.RecordBatch]

_log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have two non-null bigint columns. Edges are undirected and may be duplicated.
    """
    mappings = []
    for seed in itertools.count():
        stars = edges.mapInArrow(
            _make_star_contraction_task(seed), "node long, root long, priority long"
        )
        # A node has one row per chunk that it occurs in, regardless of its degree.
        priority_window = Window.partitionBy("node").orderBy("priority")
        stars = store(
            stars.select(
                "node",
                "root",
                F.first("root").over(priority_window).alias("component"),
                (F.row_number().over(priority_window) == 1).alias("is_first"),
            )
        )
        mappings.append(stars.where("is_first").select("node", "component"))
        if stars.where("root != component").isEmpty():
            break
        star_edges = stars.where("node != root").selectExpr(
            "root AS node", "component AS other"
        )
        relabelled = lookup(star_edges, mappings[-1], ["node"], "inner").where(
            "component != other"
        )
        edges = relabelled.select(
            F.least("component", "other").alias("low"),
            F.greatest("component", "other").alias("high"),
        ).distinct()

    _log.info("components settled after %d passes", len(mappings))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(mapping, labels.toDF("component", "final"), ["component"])
        labels = store(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row and materialise the result to keep the ids stable."""
    return store(df.withColumn("node", F.monotonically_increasing_id()))


def _make_star_contraction_task(seed: int) -> Callable[[Batches], Batches]:
    """Build a task that maps each node to the lowest-priority node reachable in a chunk of edges.

    It is a closure so that executors can run it without having this package installed.
    """
    multipliers = np.random.default_rng(seed).integers(
        0, 2**64, 2, dtype=np.uint64
    ) | np.uint64(1)

    def compute_priorities(nodes: np.ndarray) -> np.ndarray:
        # Odd multipliers and XOR shifts permute the 64-bit integers, so priorities never tie.
        hashes = nodes.view(np.uint64)
        for multiplier in multipliers:
            hashes = (hashes ^ (hashes >> np.uint64(32))) * multiplier
        return hashes.view(np.int64)

    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        root = np.arange(num_nodes)
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            left, right = root[left], root[right]
        return root

    def contract_partition(batches: Batches) -> Batches:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            )
            priority, first_indices, dense_ids = np.unique(
                compute_priorities(endpoints), return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            root = find_roots(len(nodes), *np.split(dense_ids, 2))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "priority": priority[root]}
            )

    return contract_partition
