"""Fixed-size counter arrays, populated per task and aggregated with a shuffle."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidyforce.llm.batches import Batches, pack, iter_rows, unpack

COUNTER_SCHEMA = "part int, counts binary"

_NUM_PARTITIONS = 256


def partition_counters(counts: np.ndarray) -> dict[str, pa.Array]:
    """Split a task's counters into ``COUNTER_SCHEMA`` rows that can be summed in parallel."""
    return {
        "part": pa.array(range(_NUM_PARTITIONS), pa.int32()),
        "counts": pa.array(
            map(pack, np.array_split(counts, _NUM_PARTITIONS)), pa.binary()
        ),
    }


def sum_counters(partials_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``partition_counters`` output across tasks, collecting only the ``size`` totals."""
    totals = np.zeros(size, np.int64)
    partition_views = np.array_split(totals, _NUM_PARTITIONS)
    summed_df = (
        partials_df.select("part", "counts")
        .repartition("part")
        .mapInArrow(_sum_partial_counters, COUNTER_SCHEMA)
    )
    for partition_id, counts in summed_df.collect():
        partition_views[partition_id] += unpack(bytes(counts))
    return totals


def _sum_partial_counters(batches: Batches) -> Batches:
    totals = defaultdict(int)
    for partition_id, counts in iter_rows(batches):
        totals[partition_id] += unpack(counts)
    yield pa.record_batch(
        {
            "part": pa.array(list(totals), pa.int32()),
            "counts": pa.array(map(pack, totals.values()), pa.binary()),
        }
    )
