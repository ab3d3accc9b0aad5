"""Resample data sources to target mixture weights using entropy balancing.

Each document gets a sampling rate: its expected number of copies in the mixture. The rates minimize
relative entropy to a rate of 1, subject to each source's token target and a cap. The solution is
``min(cap, exp(tilt * size))`` with one multiplier per source, found by Newton's method on the
convex dual. See Hainmueller, "Entropy balancing for causal effects" (2012). Long documents have
more tokens, so their rates change the most. Rates are then rounded to integer copy counts.

The module uses only DataFrame operations and never collects the list of sources to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.llm.expressions import array_sum
from tidyforce.llm.frames import nest_rows, stores_result, unnest_rows
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.operators.ordering import with_global_row_number, with_running_total
from tidyforce.sources.workspace import store

_SOURCE_JOIN_KEY = Exact("source")

# Rounding corrects the residual error in the rates, so a tighter tolerance is unnecessary.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 60

# Rounding searches all subsets of this many documents on each side of a source's rank cutoff.
_MARGIN = 5

_log = logging.getLogger(__name__)


@stores_result
def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a plan for ``with_copy_counts``: one row per source, with ``source_size``, ``target``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (in tokens or words). ``weights`` is either a
    DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to the sources in
    code point order, nulls last. Sources without a positive weight get no copies. ``share`` of the
    total size is allocated by weight. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed. Each source ends up within half a document of its target.

    Null is treated as a separate source, and a null size as 0. Rows with the same id and size,
    including null ids and duplicate rows, are all counted and get the same number of copies, as if
    they were one large document. Other columns are ignored. Empty input produces an empty plan.
    """
    doc_sizes = store(nest_rows(docs, **_input_columns()).drop("row"))
    histogram = store(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    targets = _with_targets(store(_with_weights(sources, weights)), share, max_copies)
    settings = {"max_copies": F.lit(max_copies), "seed": F.lit(seed)}
    return _with_rounding(
        doc_sizes, _with_tilts(histogram, targets.withColumns(settings))
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan, adding ``source_size``, ``target``, ``rate`` and ``copies`` to its documents.

    A small plan is broadcast to avoid shuffling the texts. Results are deterministic. Documents of
    size 0 keep one copy unless their source has no weight. Documents whose source is missing from
    the plan get no copies. Existing columns with the same names are overwritten.
    """
    joined = _join_sources(nest_rows(docs, **_input_columns()), plan, "left")
    rank = _pareto_rank()
    rounds_up = (rank < F.col("margin_start")) | F.array_contains("margin_draws", rank)
    copies = F.floor(_sampling_rate()) + F.when(rounds_up, 1).otherwise(0)
    return unnest_rows(
        joined,
        source_size=F.col("source_size"),
        target=F.col("target"),
        rate=_sampling_rate(),
        copies=copies.cast("int"),
    )


def repeat_rows(docs: DataFrame, count_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``count_column``."""
    return unnest_rows(
        nest_rows(docs, copy=F.explode(F.array_repeat(F.lit(0), F.col(count_column))))
    )


def _input_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("string"),
        "source": F.col("source").cast("string"),
        "size": F.greatest(F.col("size").cast("long"), F.lit(0)),
    }


def _join_sources(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return lookup(df, sources, [_SOURCE_JOIN_KEY], how, nulls_match=True)


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result is bitwise reproducible regardless of row order."""
    return F.coalesce(F.sum(values.cast("decimal(38,12)")).cast("double"), F.lit(0.0))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        weighted = _join_sources(sources, source_weights, "left")
    else:
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        indexed = with_global_row_number(
            sources, [F.asc_nulls_last("source")], "turn", start=0
        )
        weighted = indexed.withColumn(
            "weight", weight_array[F.col("turn") % len(weights)]
        ).drop("turn")
    return weighted.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add targets by water-filling: raise tokens per unit weight until no new source is capped."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= limit
        remaining_budget = _deterministic_sum(
            F.col("source_size")
        ) * share - _deterministic_sum(F.when(is_capped, limit))
        uncapped_weight = _deterministic_sum(F.when(~is_capped, weight))
        next_level = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, limit))
        level = next_level


def _sampling_rate() -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.col("max_copies").cast("double")
    )
    rate = F.when(F.col("size") == 0, 1.0).otherwise(capped_rate)
    return F.when(F.col("weight") > 0, rate).otherwise(0.0)


def _with_tilts(histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve the dual for ``tilt``, computing the gradient and Hessian in one aggregation per step.

    Each document has one source, so the Hessian is diagonal. Newton steps use the log-odds of the
    expected token count relative to its limit, which is nearly linear in the tilt. A step outside
    the bracket from ``low`` to ``high`` falls back to bisection.
    """
    target, tilt, low, high = map(F.col, ("target", "tilt", "low", "high"))
    expected = F.col("taken")
    curvature = F.col("curvature")
    limit = F.col("source_size") * F.col("max_copies")
    inf = float("inf")
    state = sources.withColumns(
        {
            "tilt": F.when(target >= limit, inf).when(target <= 0, -inf).otherwise(0.0),
            "low": F.lit(-50.0),
            "high": F.log("max_copies"),
            "solved": (target >= limit) | (target <= 0),
        }
    )
    is_uncapped = F.exp(tilt * F.col("size")) <= F.col("max_copies")
    moments = (
        _deterministic_sum(_sampling_rate() * F.col("tokens")).alias("taken"),
        _deterministic_sum(
            F.when(is_uncapped, _sampling_rate() * F.col("tokens") * F.col("size"))
        ).alias("curvature"),
    )
    state_updates = {
        "low": F.when(expected < target, tilt).otherwise(low),
        "high": F.when(expected > target, tilt).otherwise(high),
        "solved": F.col("solved") | (F.abs(expected - target) <= _TOLERANCE * target),
    }
    residual = F.log(
        F.try_divide(expected * (limit - target), target * (limit - expected))
    )
    newton_tilt = tilt - F.try_divide(
        residual * expected * (limit - expected), curvature * limit
    )
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)

    state = store(state)
    for step in range(_MAX_NEWTON_STEPS):
        if state.where("NOT solved").isEmpty():
            _log.info("the rates met their targets after %d Newton steps", step)
            break
        aggregated = (
            _join_sources(histogram, state).groupBy(state.columns).agg(*moments)
        )
        state = store(
            aggregated.withColumns(state_updates)
            .withColumn("tilt", F.when(F.col("solved"), tilt).otherwise(next_tilt))
            .select(state.columns)
        )
    return state.select(*sources.columns, "tilt")


def _pareto_rank() -> Column:
    """Return a document's rank for receiving an extra copy, or null if its rate is an integer.

    Uses Pareto sampling (Rosén, 1997): selecting the lowest ranks includes each document with a
    probability close to the fractional part of its rate.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("seed", "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = _sampling_rate() % 1
    return F.when(
        fraction > 0, F.log(uniform / (1 - uniform)) - F.log(fraction / (1 - fraction))
    )


def _with_rounding(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's rank cutoff and the subset of nearby documents best fitting its target."""
    size = F.col("size")
    rank = F.col("draw")
    gap = F.col("gap")
    ranked = store(
        _join_sources(doc_sizes, sources)
        .groupBy("source", _pareto_rank().alias("draw"))
        .agg(
            F.sum(size).alias("size"),
            F.sum(F.floor(_sampling_rate()) * size).alias("certain"),
        )
    )
    guaranteed_tokens = ranked.groupBy("source").agg(F.sum("certain").alias("certain"))
    gaps = _join_sources(guaranteed_tokens, sources).select(
        "source", (F.col("target") - F.col("certain")).alias("gap")
    )
    candidates = ranked.where(rank.isNotNull()).drop("certain")
    running_totals = _join_sources(
        with_running_total(candidates, "size", "draw", "through", [_SOURCE_JOIN_KEY]),
        store(gaps),
    )
    overshoot = F.col("through") - gap
    cutoff_window = Window.partitionBy("source", overshoot > 0).orderBy(
        F.abs(overshoot)
    )
    margins = (
        running_totals.withColumn("place", F.row_number().over(cutoff_window))
        .where(F.col("place") <= _MARGIN)
        .groupBy("source")
        .agg(
            F.min(rank).alias("margin_start"),
            F.max(size - overshoot).alias("gap"),
            F.sort_array(F.collect_list(F.struct(rank, size))).alias("margin"),
        )
    )

    def score_subset(bitmask: Column) -> Column:
        subset = F.filter("margin", lambda _, index: F.getbit(bitmask, index) == 1)
        return F.struct(
            F.abs(gap - array_sum(subset["size"])), subset["draw"].alias("draws")
        )

    bitmasks = F.sequence(F.lit(0), F.pow(2, F.size("margin")).cast("int") - 1)
    best_subset = F.array_min(F.transform(bitmasks, score_subset))["draws"].alias(
        "margin_draws"
    )
    return _join_sources(
        sources, margins.select("source", "margin_start", best_subset), "left"
    )
