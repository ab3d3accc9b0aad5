"""Sizing helpers that read session config and plan statistics without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate for the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
