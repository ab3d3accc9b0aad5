"""Text quality rules: repetition within a text, and boilerplate lines across a host's documents.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.llm.expressions import WORD_PATTERN, array_sum, let, null_to_empty, words
from tidyforce.llm.frames import nest_rows, stores_result, unnest_rows
from tidyforce.operators.joins import lookup
from tidyforce.operators.keys import Exact
from tidyforce.sources.workspace import store

SYMBOL_PATTERN = r"[#*$%&|<>]"

_HOST_JOIN_KEY = Exact("host")


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and flagging documents with too little text left.

    A line is removed if it occurs in more than ``max_documents`` distinct texts of a host,
    regardless of host size. A document with removed lines is flagged ``depleted`` if it retains
    less than ``min_kept_share`` of its characters, or fewer than ``min_kept_chars``.
    """

    max_documents: int = 5
    min_kept_share: float = 0.25
    min_kept_chars: int = 30


def with_text_statistics(
    docs: DataFrame, text_column: str = "text", ngram_size: int = 5
) -> DataFrame:
    """Add per-document statistics, computed on the full text without a shuffle.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line); and ``n_repeat_words`` (words covered by any
    repeated n-gram of ``ngram_size`` words). All are 0 for null and empty texts. All rows and
    columns are preserved, except that existing columns with these names are overwritten.
    """
    texts = nest_rows(docs, text=null_to_empty(text_column), words=words(text_column))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(F.col("words"), ngram_size),
    }
    return unnest_rows(
        texts, **{name: count.cast("long") for name, count in counts.items()}
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    text_column: str = "text",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate, adding ``clean_text``, ``n_removed_lines`` and ``depleted``.

    Lines are compared on their letters and digits, ignoring case and numeric values. Lines with
    neither are never removed. Duplicate texts and rows count as one document, so duplication alone
    cannot empty a text, and all copies get the same result. A count equal to a threshold is within
    the limit. Null hosts form their own group. Null and empty texts produce empty text and are not
    flagged ``depleted``. Document ids are not used. All rows are preserved, and existing columns
    with the output names are overwritten. Texts are never truncated, and empty input gives empty
    output.

    Counting shuffles only hashes and uses partial aggregation; skewed line keys are salted.
    """
    text = null_to_empty(text_column)
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    keyed_df = nest_rows(
        docs, host=host, digest=F.unhex(F.md5(text)), chars=F.length(text)
    )
    text = null_to_empty(F.col("row")[text_column])
    boilerplate_df = _find_boilerplate_lines(
        keyed_df.select("host", "digest", text.alias("text")), limits
    )
    joined_df = lookup(
        keyed_df, boilerplate_df, [_HOST_JOIN_KEY, "digest"], nulls_match=True
    )

    def drop_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    is_unchanged = F.isnull("removed")
    min_chars = F.greatest(
        F.col("chars") * limits.min_kept_share, F.lit(limits.min_kept_chars)
    )
    return unnest_rows(
        joined_df,
        clean_text=F.when(is_unchanged, text).otherwise(
            let(F.split(text, "\n"), drop_boilerplate)
        ),
        n_removed_lines=F.when(is_unchanged, 0)
        .otherwise(F.size("removed"))
        .cast("long"),
        depleted=~is_unchanged & (F.col("chars") - F.col("removed_chars") < min_chars),
    )


@stores_result
def _find_boilerplate_lines(
    texts: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the indices and total length of boilerplate lines per affected (host, digest)."""
    exploded_df = texts.select(
        "host", "digest", F.posexplode(F.split("text", "\n")).alias("at", "line")
    )
    alphanumeric = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", "")
    line_hash = let(
        F.regexp_replace(alphanumeric, r"\p{N}+", "0"),
        lambda key: F.when(key != "", F.xxhash64(key)),
    )
    lines_df = store(
        exploded_df.select(
            "host",
            "digest",
            "at",
            line_hash.alias("hash"),
            (F.length("line") + 1).alias("chars"),
        )
    )
    frequent_df = store(
        lines_df.where("hash IS NOT NULL")
        .groupBy("host", "hash")
        .agg(F.count_distinct("digest").alias("documents"))
        .where(F.col("documents") > limits.max_documents)
        .select("host", "hash")
    )
    removed_df = lookup(
        lines_df, frequent_df, [_HOST_JOIN_KEY, "hash"], "left_semi", nulls_match=True
    ).distinct()
    return removed_df.groupBy("host", "digest").agg(
        F.collect_list("at").alias("removed"), F.sum("chars").alias("removed_chars")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(text_words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the 64-bit n-gram hashes makes duplicates adjacent, which keeps long texts cheap.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(ngram_size)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, pos: F.struct(h.alias("hash"), pos.alias("at"))
        )
        starts = let(F.sort_array(ngrams), find_repeat_starts)
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(text_words) - ngram_size),
        lambda pos: F.xxhash64(
            *(text_words[pos + offset] for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(text_words) > ngram_size, let(hashes, count_from_hashes)
    ).otherwise(0)
