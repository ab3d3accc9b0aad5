"""Range partitioning into evenly sized slices using precomputed bounds.

Spark's built-in range partitioning resamples its bounds for every job. With fixed bounds, a row's
slice is a column expression, so per-slice totals can be aggregated without shuffling the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidyforce.operators.sizing import get_shuffle_partitions

_ROWS_PER_SLICE = 100_000

# With this many sampled rows per slice, slice sizes vary by about 10%.
_SAMPLES_PER_SLICE = 100


class SliceBounds:
    """Boundary keys that split a materialized DataFrame into ``slices`` ranges.

    The choice of bounds does not affect results. Columns sort ascending with nulls first, except
    those listed in ``descending``, which sort descending with nulls last.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], descending: Collection[str] = ()
    ):
        row_count = rows.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_slices = min(
            max(row_count // _ROWS_PER_SLICE, parallelism), get_shuffle_partitions(rows)
        )
        keys_df = rows.select(*order_by)
        sample = (
            keys_df.sample(
                min(num_slices * _SAMPLES_PER_SLICE / max(row_count, 1), 1.0), seed=0
            )
            .repartition(1)
            .sortWithinPartitions(
                *(F.desc(name) if name in descending else name for name in order_by)
            )
            .collect()
        )
        bounds = [
            sample[len(sample) * i // num_slices]
            for i in range(1, num_slices)
            if sample
        ]
        self.slices = len(bounds) + 1
        self._descending = descending
        self._columns = [
            (
                field.name,
                F.lit([bound[i] for bound in bounds]).cast(ArrayType(field.dataType)),
            )
            for i, field in enumerate(keys_df.schema)
        ]

    def passed(self, or_met: bool = False) -> Column:
        """Count the bounds before each row by binary search, including equal ones if ``or_met``."""

        def search_step(acc: Column, step: Column) -> Column:
            is_past_bound = F.lit(or_met)
            for name, bounds in reversed(self._columns):
                left = F.get(bounds, acc + step - 1)
                right = F.col(name)
                if name in self._descending:
                    left, right = right, left
                is_less = F.coalesce(left < right, left.isNull())
                is_past_bound = F.when(left.eqNullSafe(right), is_past_bound).otherwise(
                    is_less
                )
            return F.when(
                (acc + step < self.slices) & is_past_bound, acc + step
            ).otherwise(acc)

        steps = [1 << bit for bit in reversed(range(self.slices.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), search_step)
