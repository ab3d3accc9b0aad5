"""Learn label normalization rules from the data instead of reviewing distinct values manually.

Variants are detected in two ways. Spellings are variants if they share a normalized form
(``core``): the label with encoding errors repaired and case, accents, padding and trailing periods
removed. A normalized label that extends a more frequent prefix (``stem``), as "crypto assets"
extends "crypto", is a variant only if the same companies use both. This avoids merging "nigeria"
into "niger". A delimited list is never treated as a variant of its first item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.functions.text import match_key, repair_mojibake
from tidyforce.operators.grouping import max_by_weight
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.operators.mutate import update_where
from tidyforce.plans.companies import get_reports_with_company
from tidyforce.sources.workspace import checkpoint, store

LABEL_COLUMNS = ("industry", "location", "country")
# A longer place name is often a different place, so extension rules are opt-in for these columns.
PLACE_COLUMNS = ("location", "country")

_LIST_SEPARATOR = "[,;/|]"
# Thresholds for an extension rule: the number of its companies that also use other labels, and
# the mean share of those other reports that use the prefix.
_MIN_COMPANIES, _MIN_STEM_SHARE = 2, 0.333333

# Replacement characters left by a lossy encoding conversion.
_GARBLED_CHAR_PATTERN = r"[?\ufffd]"

_COLUMN = Exact("column_name")
_LABEL = Exact("label")
_CORE = Exact("core")


def learn_rules(
    reports: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Propose one rule per variant spelling, with its ``canonical`` label and variant ``kind``.

    The canonical label is the most frequent correctly encoded spelling and is never a variant
    itself. Extension rules also include ``support`` (a company count) and ``share`` (the mean
    fraction of those companies' other reports that use the canonical label).
    """
    spellings_df = store(_count_spellings(reports, columns))
    sort_key = F.struct("is_garbled", -F.col("variant_rows"), _LABEL)
    canonical_df = store(
        spellings_df.groupBy(_COLUMN, _CORE).agg(
            F.min_by(_LABEL, sort_key).alias("canonical"),
            F.min_by("variant_rows", sort_key).alias("canonical_rows"),
            F.sum("variant_rows").alias("core_rows"),
        )
    )
    prefixes_df = _select_confirmed_prefixes(
        store(_find_more_frequent_prefixes(canonical_df)),
        _count_cores_by_company(reports, columns, spellings_df),
    )
    resolved_df = lookup(spellings_df, prefixes_df, [_COLUMN, _CORE]).withColumn(
        _CORE, F.coalesce("stem", _CORE)
    )
    kind = (
        F.when(F.isnotnull("stem"), "extension")
        .when(F.col("is_garbled"), "garbled_encoding")
        .when(F.lower(_LABEL) == F.lower("canonical"), "case")
        .when(match_key(_LABEL) == match_key("canonical"), "accents")
        .otherwise("padding_or_periods")
    )
    return (
        lookup(resolved_df, canonical_df, [_COLUMN, _CORE])
        .where("label != canonical")
        .select(
            _COLUMN,
            F.col(_LABEL).alias("variant"),
            "canonical",
            kind.alias("kind"),
            "variant_rows",
            "canonical_rows",
            "support",
            "share",
        )
    )


def filter_safe_rules(rules_df: DataFrame) -> DataFrame:
    """Return the rules that need no manual review, excluding extension rules for place columns."""
    return rules_df.where(
        (F.col("kind") != "extension") | ~F.col(_COLUMN).isin(*PLACE_COLUMNS)
    )


def apply_rules(
    reports: DataFrame, rules_df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace each variant with its canonical label. Assumes at most one rule per variant."""
    for name in columns:
        mapping_df = rules_df.where(F.col(_COLUMN) == name).select(
            F.col("variant").alias(name), "canonical"
        )
        joined_df = lookup(reports, mapping_df, [Exact(name)])
        reports = joined_df.withColumn(name, F.coalesce("canonical", name)).drop(
            "canonical"
        )
    return reports


def _count_spellings(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct spelling with its row count, normalized form and ``is_garbled`` flag."""
    labels_df = reports.unpivot([], list(columns), _COLUMN, _LABEL)
    counts_df = labels_df.groupBy(_COLUMN, _LABEL).agg(
        F.count("*").alias("variant_rows")
    )
    # Mojibake cannot be decoded after a case change, so reuse a case-insensitive match's repair.
    repaired = F.min(repair_mojibake(_LABEL)).over(
        Window.partitionBy(_COLUMN, F.lower(_LABEL))
    )
    decoded_df = checkpoint(counts_df.withColumn("text", F.coalesce(repaired, _LABEL)))
    normalized = F.regexp_replace(
        F.regexp_replace(match_key("text"), r"\s+", " "), r"^ |[ .]+\z", ""
    )
    return (
        _repair_garbled_spellings(decoded_df)
        .select(
            *counts_df.columns,
            F.expr("text != label AS is_garbled"),
            normalized.alias(_CORE),
        )
        .where("core != ''")
    )


def _repair_garbled_spellings(spellings_df: DataFrame) -> DataFrame:
    """Replace text like "Malm?" with the most frequent match whose non-ASCII letters are intact."""
    masked_text = F.regexp_replace(
        F.lower("text"), rf"[\P{{ASCII}}{_GARBLED_CHAR_PATTERN}]+", "?"
    )
    masked_df = spellings_df.withColumn("outline", masked_text)
    has_replacement_chars = F.col("text").rlike(_GARBLED_CHAR_PATTERN)
    intact_df = (
        masked_df.where(~has_replacement_chars & F.col("outline").rlike("[a-z]"))
        .groupBy(_COLUMN, "outline")
        .agg(max_by_weight("text", "variant_rows").alias("intact"))
    )
    joined_df = lookup(masked_df, intact_df, [_COLUMN, Exact("outline")])
    return update_where(
        joined_df, has_replacement_chars, {"text": F.coalesce("intact", "text")}
    )


def _find_more_frequent_prefixes(labels_df: DataFrame) -> DataFrame:
    """Pair each normalized label with every more frequent label that is a prefix of it.

    Pairs are excluded if the remaining suffix contains a list separator.

    To keep long labels cheap, prefixes are generated only at existing label lengths and shuffled
    as hashes. Labels totaling n characters have fewer than sqrt(2n) distinct lengths.
    """
    lengths_df = store(
        labels_df.groupBy(_COLUMN).agg(F.collect_set(F.length(_CORE)).alias("lengths"))
    )
    prefix_length = F.explode(
        F.filter("lengths", lambda length: length < F.length(_CORE))
    )
    hashed_df = labels_df.withColumn("core_hash", F.xxhash64(_COLUMN, _CORE))
    prefixes_df = (
        lookup(hashed_df, lengths_df, [_COLUMN])
        .select("*", prefix_length.alias("length"))
        .select(
            "core_hash", F.xxhash64(_COLUMN, F.left(_CORE, "length")).alias("stem_hash")
        )
    )
    candidates_df = hashed_df.selectExpr(
        "core_hash AS stem_hash", "core AS stem", "core_rows AS stem_rows"
    )
    suffix = F.substr(_CORE, F.length("stem") + 1)
    return (
        lookup(prefixes_df, candidates_df, ["stem_hash"], "inner")
        .join(hashed_df, "core_hash")
        .where(F.startswith(_CORE, "stem") & ~suffix.rlike(_LIST_SEPARATOR))
        .where("stem_rows > core_rows")
        .select(_COLUMN, _CORE, "stem", "stem_rows")
    )


def _count_cores_by_company(
    reports: DataFrame, columns: Sequence[str], spellings_df: DataFrame
) -> DataFrame:
    """Count the occurrences of each normalized label per company."""
    keyed_df = get_reports_with_company(reports).withColumn(
        "company", match_key("company")
    )
    labels_df = keyed_df.unpivot("company", list(columns), _COLUMN, _LABEL)
    joined_df = lookup(labels_df, spellings_df, [_COLUMN, _LABEL], "inner")
    return checkpoint(
        joined_df.groupBy("company", _COLUMN, _CORE).agg(F.count("*").alias("uses"))
    )


def _select_confirmed_prefixes(
    prefixes_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Select each extension's most frequent prefix that meets the support and share thresholds."""
    totals_df = counts_df.groupBy("company", _COLUMN).agg(
        F.sum("uses").alias("all_uses")
    )
    prefix_counts_df = counts_df.withColumnsRenamed(
        {_CORE: "stem", "uses": "stem_uses"}
    )
    share = F.try_divide(F.zeroifnull("stem_uses"), F.col("all_uses") - F.col("uses"))
    confirmed_df = store(
        lookup(counts_df, prefixes_df, [_COLUMN, _CORE], "inner")
        .join(totals_df, ["company", _COLUMN])
        .join(prefix_counts_df, ["company", _COLUMN, "stem"], "left")
        .groupBy(prefixes_df.columns)
        .agg(F.count(share).alias("support"), F.round(F.avg(share), 6).alias("share"))
        .where(
            (F.col("support") >= _MIN_COMPANIES) & (F.col("share") >= _MIN_STEM_SHARE)
        )
        .groupBy(_COLUMN, _CORE)
        .agg(
            F.min(F.struct(-F.col("stem_rows"), "stem", "support", "share")).alias(
                "best"
            )
        )
        .select(_COLUMN, _CORE, "best.stem", "best.support", "best.share")
    )
    # Drop rules whose target label is itself a variant.
    extensions_df = confirmed_df.selectExpr(_COLUMN, "core AS stem")
    return confirmed_df.join(extensions_df, [_COLUMN, "stem"], "left_anti")
