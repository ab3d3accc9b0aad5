"""Pack document pieces into fixed-length sequences by solving a cutting-stock problem.

Spark computes a histogram of piece lengths. A linear program over that histogram, whose size is
independent of the corpus, chooses the packing patterns and how often to use each. Spark then ranks
the pieces and assigns them to the slots of those patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyforce.llm.batches import lengths_to_bounds
from tidyforce.llm.cutting_stock import plan_bins
from tidyforce.llm.frames import nest_rows, unnest_rows
from tidyforce.llm.tokens import TOKEN_DTYPE
from tidyforce.operators.ordering import with_global_row_number
from tidyforce.session import using
from tidyforce.sources.tables import create_literal_df
from tidyforce.sources.workspace import store

_SLOTS_SCHEMA = (
    "width long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)

# Token ids have few long repeats, so they only compress well with an entropy-coding codec.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def pack_pieces(
    pieces: DataFrame,
    max_length: int,
    *,
    key: Sequence[str] = ("doc_id", "start"),
    grain: int = 4,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``max_length``.

    Sequences are numbered from 0, and the pieces in each are contiguous. Planning rounds lengths
    up to multiples of ``grain``, which keeps the linear program small and costs fewer than
    ``grain`` padding tokens per piece. Pieces of equal width are ranked by a hash of ``key``, so
    adjacent input rows are not packed together.

    Every row is placed exactly once, including duplicate rows and rows with tied or null keys.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are overwritten.
    Empty input produces no sequences. Raises ``ValueError`` for a null or out-of-range length.
    """
    if max_length % grain:
        raise ValueError(
            f"the grain {grain} must divide the sequence length {max_length}"
        )
    length = F.col("length")
    width = F.when(length.between(1, max_length), F.ceil(length / grain))
    helper_columns = {"length": length, "width": width, "draw": F.xxhash64(*key)}
    # Materialize with a surrogate key so the token ids can be left out until the final join.
    with using(pieces.sparkSession, _ZSTD_PARQUET_CONF):
        keyed_df = store(
            nest_rows(pieces, **helper_columns, piece=F.monotonically_increasing_id())
        )
    histogram = dict(keyed_df.groupBy("width").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    slots = _plan_slots(histogram, max_length // grain) if histogram else []

    rank = F.col("rank")
    ranked_df = with_global_row_number(
        keyed_df.drop("row"), ["width", "draw", "piece"], "rank", start=0
    )
    # Safe to broadcast: there are only a few slots per width, regardless of corpus size.
    slotted_df = ranked_df.join(
        F.broadcast(
            create_literal_df(
                pieces.sparkSession, slots, StructType.fromDDL(_SLOTS_SCHEMA)
            )
        ),
        "width",
    ).where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    assigned_df = slotted_df.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    end_offset = F.sum(length).over(
        Window.partitionBy("sequence_id").orderBy("draw", "rank")
    )
    offsets_df = assigned_df.select(
        "piece", "sequence_id", (end_offset - length).alias("offset")
    )
    joined_df = keyed_df.select("piece", "row").join(offsets_df, "piece")
    return unnest_rows(
        joined_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(
    packed_df: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``. ``offsets`` holds the start of
    each piece, for attention masks. The ids are padded with ``pad_id`` to ``padded_length``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    n_padding = (padded_length(n_tokens, max_length) - n_tokens).cast("int")
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], TOKEN_DTYPE).tobytes().hex()), n_padding)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def padded_length(n_tokens: Column, max_length: int) -> Column:
    """Return ``n_tokens`` if it is a power of two (batchable unpadded), else ``max_length``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_length)


def _plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Assign a range of piece ranks to each width in each packing pattern."""
    widths, demand = np.array(sorted(histogram.items())).T
    next_rank = lengths_to_bounds(demand)
    first_sequence = 0
    slots = []
    for pattern, n_sequences in plan_bins(widths, demand, capacity):
        for index in np.flatnonzero(pattern):
            first_rank = next_rank[index]
            end_rank = next_rank[index] + pattern[index] * n_sequences
            slots.append(
                (widths[index], first_rank, end_rank, pattern[index], first_sequence)
            )
            next_rank[index] = end_rank
        first_sequence += n_sequences
    return slots
