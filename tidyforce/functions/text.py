"""Case- and accent-insensitive text comparison. Whitespace is significant.

Text is compared by its *match key*: lowercased, with combining marks removed. The key is a plain
string, so it hashes and sorts as bytes. This makes deduplication about six times faster than
with the ``UNICODE_CI_AI`` collation. Unlike that collation, the key also supports ``LIKE``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has no letters with a decomposition beyond its first three planes.
_NON_ASCII_LETTERS = range(0x80, 0x30000)

# A Hangul syllable's code point encodes its jamo: an initial, a vowel and an optional final.
_FIRST_HANGUL_SYLLABLE = 0xAC00
_INITIALS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_FINALS = range(0x11A8, 0x11C3)
_HANGUL_SYLLABLE_COUNT = len(_INITIALS) * len(_VOWELS) * (len(_FINALS) + 1)
# Hangul syllables and CJK compatibility ideographs, which need a slower normalization path.
_EAST_ASIAN_PATTERN = r"[\uac00-\ud7a3\uf900-\ufaff\x{2f800}-\x{2fa1f}]"


def quoted(name: str) -> str:
    """Quote a column or table name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _strip_combining_marks(text: str) -> str:
    return "".join(
        char for char in text if not unicodedata.category(char).startswith("M")
    )


def _build_character_class(characters: Iterable[str]) -> str:
    return "[" + "".join(rf"\x{{{ord(character):x}}}" for character in characters) + "]"


@cache
def _build_base_letter_map(ideographs: bool = False) -> dict[str, str]:
    """Map precomposed lowercase letters to their base letters, since Spark has no NFD function."""
    base_letter_map = {} if ideographs else {"ς": "σ"}
    for letter in filter(unicodedata.decomposition, map(chr, _NON_ASCII_LETTERS)):
        if (
            letter == letter.lower()
            and ("IDEOGRAPH" in unicodedata.name(letter)) == ideographs
        ):
            base = _strip_combining_marks(unicodedata.normalize("NFD", letter))
            if len(base) == 1 and base != letter:
                base_letter_map[letter] = base
    return base_letter_map


def _translate_sql(text: str, char_map: dict[str, str]) -> str:
    return f"translate({text}, '{''.join(char_map)}', '{''.join(char_map.values())}')"


def _decompose_hangul_sql(text: str) -> str:
    def lookup_jamo_sql(code_points: range, index: str) -> str:
        return f"substr('{''.join(map(chr, code_points))}', {index} + 1, 1)"

    offset = f"(ascii(_char) - {_FIRST_HANGUL_SYLLABLE})"
    final_count = len(_FINALS) + 1
    jamo = (
        lookup_jamo_sql(_INITIALS, f"{offset} DIV {len(_VOWELS) * final_count}"),
        lookup_jamo_sql(_VOWELS, f"{offset} DIV {final_count} % {len(_VOWELS)}"),
        f"if({offset} % {final_count} = 0, '', {lookup_jamo_sql(_FINALS, f'{offset} % {final_count} - 1')})",
    )
    decomposed = f"if({offset} >= 0 AND {offset} < {_HANGUL_SYLLABLE_COUNT}, concat({', '.join(jamo)}), _char)"
    return f"array_join(transform(split({text}, ''), _char -> {decomposed}), '')"


def literal_key(text: str) -> str:
    """Return the match key for a string literal, such as a search prefix."""
    return _strip_combining_marks(unicodedata.normalize("NFD", text.lower())).replace(
        "ς", "σ"
    )


def strip_accents_sql(lowercased: str) -> str:
    """Build Spark SQL that converts lowercase text to its match key. ASCII passes through as is."""
    east_asian = _decompose_hangul_sql(
        _translate_sql(lowercased, _build_base_letter_map(ideographs=True))
    )
    text = (
        f"if({lowercased} RLIKE r'{_EAST_ASIAN_PATTERN}', {east_asian}, {lowercased})"
    )
    return (
        f"CASE WHEN octet_length({lowercased}) = length({lowercased}) THEN {lowercased} "
        rf"ELSE regexp_replace({_translate_sql(text, _build_base_letter_map())}, r'\p{{M}}', '') END"
    )


def match_key_sql(column: str) -> str:
    """Return the ``match_key`` expression as a Spark SQL string."""
    return strip_accents_sql(f"lower({quoted(column)})")


def match_key(column: str) -> Column:
    """Lowercase the column and strip both precomposed and combining accents."""
    return F.expr(match_key_sql(column))


def normalize_for_display(column: str) -> Column:
    """Normalize text for display: apply NFD, strip combining marks and lowercase.

    Unlike ``match_key``, this preserves final sigma. It is a Python UDF, so use it on distinct values.
    """

    @F.arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), r"\p{M}", ""
        )
        return pa.array(
            [text and text.lower() for text in unaccented.to_pylist()], pa.string()
        )

    return normalize_udf(column)


def composite_key_sql(columns: Sequence[str]) -> str:
    """Build Spark SQL that lowercases and concatenates columns for single-pass accent stripping.

    The null marker and separator are uppercase, so they cannot collide with the lowercased values.
    """
    expressions = [f"lower({quoted(name)})" for name in columns]
    if len(expressions) == 1:
        return expressions[0]
    return (
        "concat_ws('S', "
        + ", ".join(f"coalesce({expr}, 'N')" for expr in expressions)
        + ")"
    )


def equals_normalized(column: str, text: str) -> Column:
    """Return whether the column equals ``text``, ignoring case and accents."""
    return match_key(column) == literal_key(text)


def like(column: str, pattern: str) -> Column:
    """Apply SQL ``LIKE`` with ``%`` and ``_`` wildcards, ignoring case and accents."""
    return match_key(column).like(literal_key(pattern))


def locate_normalized(column: str, text: str) -> Column:
    """Return the first 1-based position of ``text``, ignoring case and accents, or 0 if not found.

    The search runs on the original text, since removing combining marks would shift the position.
    """
    base_letter_map = _build_base_letter_map()

    def build_variant_pattern(base: str) -> str:
        return _build_character_class(
            [
                base,
                *(
                    letter
                    for letter in base_letter_map
                    if base_letter_map[letter] == base
                ),
            ]
        )

    pattern = r"\p{M}*".join(map(build_variant_pattern, literal_key(text)))
    prefix = F.regexp_extract(column, f"(?isu)^(.*?){pattern}", 1)
    found = F.col(column).rlike(f"(?iu){pattern}")
    return F.when(found, F.length(prefix) + 1).when(~found, 0)


def is_null_or_empty(column: str) -> Column:
    """Return whether the column is null or empty. Whitespace-only strings are not empty."""
    return F.col(column).isNull() | (F.col(column) == "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def without_trailing(column: str, characters: str) -> Column:
    """Strip all trailing ``characters`` from the column."""
    char_class = _build_character_class(characters)
    return F.regexp_replace(column, rf"(?<!{char_class}){char_class}++\z", "")


def repair_mojibake(column: str) -> Column:
    """Repair UTF-8 text that was decoded as Latin-1 or Windows-1252. Return null for other text."""
    cp1252_chars = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
    latin1_text = F.translate(
        column, cp1252_chars, cp1252_chars.encode("cp1252").decode("latin-1")
    )
    is_candidate = latin1_text.rlike(r"^[\x00-\x7f]*+[\x00-\xff]++\z")
    return F.when(
        is_candidate,
        F.try_validate_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string")),
    )
