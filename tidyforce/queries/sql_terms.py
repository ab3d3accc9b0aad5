"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries deliberately use the simplest approach, such as whole-partition windows and
self-joins, so that they verify the Spark plans independently instead of mirroring them.
"""

from __future__ import annotations

RECORD_COLUMNS = (
    "company, location, industry, total_laid_off, percentage_laid_off, layoff_date, stage, "
    "country, funds_raised_millions"
)
TIE_BREAK_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in RECORD_COLUMNS.split(", ")
)


def key(*exprs: str) -> str:
    """Build comma-separated SQL keys that lowercase each expression and strip its accents."""
    return ", ".join(f"lower(strip_accents({expr}))" for expr in exprs)


def parse_number(expr: str, sql_type: str) -> str:
    """Build SQL that trims and parses an unsigned integer or decimal, yielding null if invalid."""
    return (
        rf"CASE WHEN regexp_full_match(trim({expr}, ' '), '[0-9]+(\.[0-9]+)?') "
        f"THEN TRY_CAST(trim({expr}, ' ') AS {sql_type}) END"
    )


def parse_date(expr: str) -> str:
    """Build SQL that trims and parses a month/day/year date, yielding null if invalid."""
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND {expr} NOT LIKE '%/0000%' "
        f"THEN try_strptime(trim({expr}, ' '), '%m/%d/%Y')::DATE END"
    )


def is_parseable(raw_expr: str, parsed_expr: str) -> str:
    """Build a SQL predicate that is true if the raw value is null, blank or parsed successfully."""
    return f"(coalesce(trim({raw_expr}, ' '), '') = '' OR ({parsed_expr}) IS NOT NULL)"


PARSED_COUNT = parse_number("raw.total_laid_off", "INTEGER")
PARSED_FRACTION = parse_number("raw.percentage_laid_off", "DECIMAL(5, 4)")
PARSED_DATE = parse_date("raw.layoff_date")

IS_COUNT_PARSEABLE = is_parseable("raw.total_laid_off", PARSED_COUNT)
IS_FRACTION_PARSEABLE = is_parseable("raw.percentage_laid_off", PARSED_FRACTION)
IS_DATE_PARSEABLE = is_parseable("raw.layoff_date", PARSED_DATE)
