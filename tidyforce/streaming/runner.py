"""Helpers for writing a stream to ``LiveTables`` with exactly-once batch commits."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyforce.session import using
from tidyforce.sources.workspace import scratch_scope
from tidyforce.streaming.tables import Changes, LiveTables, TableSpec

# How often a long-running job polls for new rows.
DEFAULT_TRIGGER_INTERVAL = "30 seconds"

BatchProcessor = Callable[[DataFrame, LiveTables], Changes]


def start_streaming_query(
    stream_df: DataFrame,
    table_specs: Mapping[str, TableSpec],
    process_batch: BatchProcessor,
    output: str,
    trigger_interval: str | None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that commits the changes returned by ``process_batch`` for each micro-batch.

    ``process_batch`` receives the batch and the current tables. If ``trigger_interval`` is None,
    the query processes all available data and stops. Restarting with the same ``output`` resumes
    from the checkpoint. ``settings`` apply only to this query.
    """
    with using(stream_df.sparkSession, settings or {}):
        tables = LiveTables.resume_or_start(stream_df.sparkSession, output, table_specs)

    @scratch_scope()
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == tables.batch_id:
            # Replayed batch: the query stopped after publishing but before Spark's own commit.
            # The tables already include it, but the rows must be read to advance the query state.
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == tables.batch_id + 1:
            tables.commit(batch_id, process_batch(batch_df, tables))
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow {tables.batch_id} in {output}"
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with using(stream_df.sparkSession, settings or {}):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches. Use ``part`` to extract each one's rows."""
    struct_dfs = [df.select(F.struct("*").alias(name)) for name, df in streams.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def part(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch of ``union_streams`` output."""
    return batch_df.where(F.isnotnull(stream_name)).select(f"{stream_name}.*")
