"""I-Match fingerprints: hashes of the terms of a text that are neither too common nor too rare.

The lexicon contains the terms within an inverse document frequency (IDF) range (Chowdhury et al.,
2002). A single hash of a text's sorted lexicon terms is sensitive to small edits, so the lexicon
is randomly split into subsets that are hashed separately (following Kołcz et al., 2004).
Subset sizes decrease geometrically, so a text of any length has subsets with only a few terms,
whose hashes are robust to edits. The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyforce.llm.expressions import null_to_empty
from tidyforce.llm.frames import stores_result
from tidyforce.operators.joins import lookup

TERM = r"[\p{L}\p{N}]+"

# Larger lexicons use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_TERMS = 1_000_000

# Sentinel subset id for the full-text hash, used when a text has no lexicon terms.
_WHOLE_TEXT = 255


@stores_result
def build_lexicon(
    docs: DataFrame,
    text_column: str = "text",
    *,
    min_idf: float = math.log(10),
    max_idf: float = math.log(10_000),
    subsets: int = 64,
    shrink: float = 0.89,
    seed: int = 0,
) -> DataFrame:
    """Return the hashed ``term`` and its ``subset`` for each term within the IDF range.

    IDF is ``ln(N / df)`` and both bounds are inclusive. Each subset is ``shrink`` times the size
    of the previous one. Every row counts as a document, including duplicates and null or empty
    texts. Empty input returns an empty lexicon. With the defaults, the lexicon has at most 10,000
    times as many terms as an average document.
    """
    if not 0 < subsets < _WHOLE_TEXT:
        raise ValueError(f"there can be 1 to {_WHOLE_TEXT - 1} subsets, not {subsets}")
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "term"), 11) / 2.0**53
    subset = F.log(1 - uniform * (1 - shrink**subsets)) / math.log(shrink)
    return (
        docs.select(
            F.explode(_distinct_terms(null_to_empty(text_column))).alias("word")
        )
        .groupBy(F.xxhash64("word").alias("term"))
        .count()
        .where(idf.between(min_idf - 1e-9, max_idf + 1e-9))
        .select("term", subset.cast("int").alias("subset"))
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return one ``fingerprint`` per ``key``, with a ``subset:hash`` entry per matched subset.

    Fingerprints are equal when the texts have the same lexicon terms, regardless of order, case
    and frequency. A text with no lexicon terms, such as a null or empty one, falls back to a
    full-text hash and matches only exact duplicates. Rows with the same key, including a null key,
    form one document with the union of their terms, so duplicate rows have no effect. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    text = null_to_empty(text_column)
    key_aliases = [f"key_{index}" for index in range(len(key))]
    entries = F.concat(F.array(F.md5(text)), _distinct_terms(text))
    terms_df = docs.select(
        *(F.col(name).alias(alias) for name, alias in zip(key, key_aliases)),
        F.posexplode(entries),
    ).select(
        *key_aliases,
        (F.col("pos") == 0).alias("is_whole"),
        F.xxhash64("col").alias("term"),
    )
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        joined_df = terms_df.join(F.broadcast(lexicon), "term", "left")
    else:
        joined_df = lookup(terms_df, lexicon, ["term"])

    subset = F.when(F.col("is_whole"), _WHOLE_TEXT).otherwise(F.col("subset"))
    digest = F.xxhash64(F.sort_array(F.collect_set("term")))
    hashes_df = (
        joined_df.select(*key_aliases, subset.alias("subset"), "term")
        .where("subset IS NOT NULL")
        .groupBy(*key_aliases, "subset")
        .agg(
            F.concat_ws(":", _to_hex(F.col("subset"), 2), _to_hex(digest, 10)).alias(
                "part"
            )
        )
    )
    hashes = F.collect_list(F.when(F.col("subset") != _WHOLE_TEXT, F.col("part")))
    fallback = F.max(F.when(F.col("subset") == _WHOLE_TEXT, F.col("part")))
    fingerprint = F.coalesce(
        F.nullif(F.array_join(F.sort_array(hashes), " "), F.lit("")), fallback
    )
    return hashes_df.groupBy(key_aliases).agg(fingerprint).toDF(*key, "fingerprint")


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction (0 to 1) of subsets in either fingerprint whose hashes match."""
    matching_hashes = F.array_intersect(F.split(fingerprint, " "), F.split(other, " "))
    subsets = F.array_distinct(
        F.regexp_extract_all(F.concat_ws(" ", fingerprint, other), F.lit("..:"), 0)
    )
    return F.try_divide(F.size(matching_hashes), F.size(subsets))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0))


def _to_hex(value: Column, num_digits: int) -> Column:
    return F.lpad(F.hex(value.bitwiseAND(16**num_digits - 1)), num_digits, "0")
