"""Detect and redact secrets: known formats by regex, unknown formats by randomness tests.

The tests in ``randomness`` are applied to every long run of token characters, and to its long parts
delimited by ``-``, ``_`` and ``/``, since a prefix or path can hide a key. The p-value cutoff is
calibrated per encoding and length on the whole corpus to limit the false discovery rate.
Uses only built-in DataFrame functions, and the texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.llm.expressions import let, null_to_empty, prefix_sums
from tidyforce.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)

# Known secret formats. Their order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"
# On shorter tokens the tests lack the statistical power to distinguish keys from words and names.
MIN_RANDOM_LENGTH = 16
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM_LENGTH},}}"
CANDIDATE_PART_PATTERN = rf"[A-Za-z0-9+]{{{MIN_RANDOM_LENGTH},}}"

# Candidate values for each stratum's minimum p-value.
P_VALUE_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)

_SPANS_SCHEMA = "array<struct<start:int,order:int,end:int,kind:string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def calibrate_cutoffs(
    docs: DataFrame, text_column: str = "text", false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """Return the minimum p-value for flagging a secret in each (encoding, length) stratum.

    Truly random tokens have uniform p-values, so twice the count above 0.5 estimates their number
    (Storey, 2002). Tokens passing a cutoff in excess of the expected random count are false
    discoveries. The lowest cutoff at which that excess is not significantly above the target rate
    is selected. The tests have little power on short tokens, so those strata get stricter cutoffs.

    Candidate tokens and their parts are deduplicated across all texts, so each counts once. Only a
    few counts per stratum are collected to the driver. Without candidates the result is empty.
    """
    token = F.col("token")
    candidates = F.regexp_extract_all(
        null_to_empty(text_column), F.lit(CANDIDATE_PATTERN), 0
    )
    parts = F.regexp_extract_all("run", F.lit(CANDIDATE_PART_PATTERN), 0)
    p_values_df = (
        docs.select(F.explode(candidates).alias("run"))
        .select(F.explode(F.array_union(F.array("run"), parts)).alias("token"))
        .distinct()
        .select(_stratum(token).alias("stratum"), _p_value(token).alias("p"))
    )
    counts_df = p_values_df.groupBy("stratum").agg(
        *(F.count_if(F.col("p") >= cutoff) for cutoff in P_VALUE_CUTOFFS)
    )
    return {
        stratum: _select_cutoff(pass_counts, false_discovery_rate)
        for stratum, *pass_counts in counts_df.collect()
    }


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    cutoffs: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans sorted by start.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may
    overlap; ties on start follow ``PATTERNS`` order, with ``random`` last. A random token that
    fully matches a known pattern is not reported again, nor are the parts of a token already
    flagged as random. Tokens shorter than ``MIN_RANDOM_LENGTH`` are detected only by pattern.
    ``cutoffs`` defaults to the result of ``calibrate_cutoffs`` on ``docs``.

    Each text is scanned in full within its own row. Null and empty texts have no spans, duplicate
    rows get identical spans, other columns pass through, and an existing ``secrets`` column is
    overwritten. Empty input gives empty output.
    """
    cutoffs = calibrate_cutoffs(docs, text_column) if cutoffs is None else cutoffs
    text = null_to_empty(text_column)
    cutoff_by_stratum = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"),
        F.lit(list(cutoffs.values())).cast("array<double>"),
    )

    def is_random(token: Column) -> Column:
        is_known_format = token.rlike(f"^({PATTERNS['access']}|{PATTERNS['hex']})$")
        cutoff = F.coalesce(
            cutoff_by_stratum[_stratum(token)], F.lit(P_VALUE_CUTOFFS[0])
        )
        return ~is_known_format & (_p_value(token) >= cutoff)

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    spans = F.concat(
        _find_spans(text, "assign", PATTERNS["assign"], is_long_enough),
        _find_spans(text, "access", PATTERNS["access"]),
        _find_spans(text, "hex", PATTERNS["hex"]),
        _find_spans(
            text, RANDOM_KIND, CANDIDATE_PATTERN, is_random, CANDIDATE_PART_PATTERN
        ),
    )
    secrets = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def redacted(text: Column, secrets: Column, replacement: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans with ``replacement``. Null text stays null."""

    def find_gaps(events: Column) -> Column:
        # Sweep line over start and end events: text is kept wherever no span is open.
        open_counts = prefix_sums(F.transform(events, lambda event: -event["closes"]))
        gaps = F.transform(
            open_counts,
            lambda count, i: F.when(
                count == 0, F.array(events[i]["at"], F.get(events, i + 1)["at"])
            ),
        )
        leading_gap = F.array(F.array(F.lit(0), events[0]["at"]))
        return F.concat(leading_gap, F.filter(gaps, lambda gap: gap.isNotNull()))

    def build_redacted_text(encoded: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not scan the preceding text.
        def slice_text(bounds: Column) -> Column:
            length = F.coalesce(4 * (bounds[1] - bounds[0]), F.length(encoded))
            data = F.concat(
                F.lit(_BYTE_ORDER_MARK), F.substring(encoded, 4 * bounds[0] + 1, length)
            )
            return F.decode(data, "UTF-32")

        return F.array_join(
            F.transform(let(events, find_gaps), slice_text), replacement
        )

    def build_events(field: str, closes: int) -> Column:
        return F.transform(
            secrets,
            lambda span: F.struct(
                span[field].alias("at"), F.lit(closes).alias("closes")
            ),
        )

    events = F.sort_array(F.concat(build_events("start", -1), build_events("end", 1)))
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return F.when(F.size(secrets) > 0, let(utf32_text, build_redacted_text)).otherwise(
        text
    )


def _stratum(token: Column) -> Column:
    """Return the token's stratum key: its encoding and length bucket (two per doubling)."""
    return F.concat_ws("/", infer_encoding(token), F.floor(2 * F.log2(F.length(token))))


def _p_value(token: Column) -> Column:
    return combined_p_value(run_randomness_tests(token, infer_encoding(token)))


def _select_cutoff(pass_counts: list[int], false_discovery_rate: float) -> float:
    max_random_count = (pass_counts[-1] + 2 * math.sqrt(pass_counts[-1]) + 2) / (
        1 - P_VALUE_CUTOFFS[-1]
    )
    return next(
        cutoff
        for cutoff, count in zip(P_VALUE_CUTOFFS, pass_counts)
        if count - max_random_count * (1 - cutoff) <= false_discovery_rate * count
    )


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
    part_pattern: str | None = None,
    offset: Column | int = 0,
) -> Column:
    """Return spans for the leftmost matches of ``pattern`` that satisfy ``predicate``.

    Rejected matches are searched again with ``part_pattern``, if given. End positions are
    cumulative sums of the gap and match lengths, shifted by ``offset``.
    """
    order = [*PATTERNS, RANDOM_KIND].index(kind)
    empty_spans = F.array().cast(_SPANS_SCHEMA)

    def match_to_spans(match: Column, relative_end: Column) -> Column:
        end = relative_end + offset
        start = end - F.length(match)
        full_span = F.array(F.struct(start, F.lit(order), end, F.lit(kind))).cast(
            _SPANS_SCHEMA
        )
        spans = F.when(predicate(match), full_span)
        if part_pattern:
            has_parts = ~match.rlike(f"^{part_pattern}$")
            spans = spans.when(
                has_parts,
                _find_spans(match, kind, part_pattern, predicate, offset=start),
            )
        return spans.otherwise(empty_spans)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.flatten(F.zip_with(matches, prefix_sums(lengths), match_to_spans))
        return F.when(F.size(matches) > 0, spans).otherwise(empty_spans)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
