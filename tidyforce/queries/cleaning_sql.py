"""DuckDB SQL equivalents of the queries in ``queries.cleaning``."""

from tidyforce.queries.feeds_sql import MERGE_LAYOFF_FEEDS, RETYPE_FEED_ATOMICALLY
from tidyforce.queries.quality_sql import LAYOFF_TABLE_SUMMARY
from tidyforce.queries.reports_sql import LAYOFF_REPORT_SUITE, top_companies
from tidyforce.queries.sql_terms import (
    TIE_BREAK_ORDER,
    PARSED_DATE,
    PARSED_FRACTION,
    IS_DATE_PARSEABLE,
    IS_FRACTION_PARSEABLE,
    key,
)

_BASE_DEDUP_KEY = key("company", "location", "industry", "country")


def _dedup_by_highest_funds(table: str) -> str:
    return f"""
    SELECT * FROM {table}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {_BASE_DEDUP_KEY}, {key("stage")}, total_laid_off, percentage_laid_off, layoff_date
        ORDER BY funds_raised_millions DESC NULLS LAST, {TIE_BREAK_ORDER})
    """


def _dedup_by_layoff(table: str) -> str:
    return f"""
    SELECT * FROM {table}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {_BASE_DEDUP_KEY}, total_laid_off, layoff_date
        ORDER BY percentage_laid_off DESC NULLS LAST, funds_raised_millions DESC NULLS LAST,
                 {TIE_BREAK_ORDER})
    """


def _standardize(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        trim(company, ' ') AS company,
        if(starts_with({key("industry")}, 'crypto'), 'Crypto', nullif(industry, '')) AS industry,
        nullif(stage, '') AS stage,
        if(starts_with({key("country")}, 'united states'), rtrim(country, '.'), country) AS country)
    FROM {table}
    """


def _apply_corrections(table: str) -> str:
    return f"""
    SELECT r.* REPLACE (
        CASE WHEN ends_with({key("r.location")}, 'seldorf') THEN 'Dusseldorf'
             WHEN starts_with({key("r.location")}, 'malm') THEN 'Malmo'
             ELSE coalesce(fix.city, r.location) END AS location,
        coalesce(fix.land, r.country) AS country,
        coalesce(fix.day, r.layoff_date) AS layoff_date)
    FROM {table} r LEFT JOIN (
        SELECT {key("company")} AS firm, max(location) AS city, max(country) AS land,
               max(layoff_date) AS day
        FROM company_fixes GROUP BY firm
    ) fix ON fix.firm = {key("r.company")}
    """


def _fill_industry(table: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(
        nullif(industry, ''),
        CASE WHEN company IS NOT NULL
             THEN max(nullif(industry, '')) OVER (PARTITION BY {key("company")}) END) AS industry)
    FROM {table}
    """


def _fill_from_event(expr: str) -> str:
    return f"""coalesce({expr}, CASE WHEN company IS NOT NULL AND layoff_date IS NOT NULL
        THEN max({expr}) OVER (PARTITION BY {key("company")}, layoff_date) END)"""


def _fill_measures_and_stage(table: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce({_fill_from_event("nullif(stage, '')")}, 'unknown') AS stage)
    FROM (SELECT * REPLACE ({_fill_from_event("total_laid_off")} AS total_laid_off,
                            {_fill_from_event("percentage_laid_off")} AS percentage_laid_off)
          FROM {table})
    WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
    """


def _fill_funds(table: str) -> str:
    return f"""
    SELECT * REPLACE ({_fill_from_event("funds_raised_millions")} AS funds_raised_millions)
    FROM {table}
    """


_STEP_CTES = f"""
WITH merged AS ({MERGE_LAYOFF_FEEDS}),
typed AS (
    SELECT * REPLACE (replace(location, ', Non-U.S.', '') AS location,
                      {PARSED_FRACTION} AS percentage_laid_off, {PARSED_DATE} AS layoff_date)
    FROM merged raw
    WHERE {IS_FRACTION_PARSEABLE} AND {IS_DATE_PARSEABLE}
),
deduplicated AS ({_dedup_by_highest_funds("typed")}),
standardized AS ({_standardize("deduplicated")}),
with_industry AS ({_fill_industry("standardized")}),
corrected AS ({_apply_corrections("with_industry")}),
filled AS ({_fill_measures_and_stage("corrected")}),
survivors AS ({_dedup_by_layoff("filled")}),
final AS ({_fill_funds("survivors")})
"""

CLEAN_LAYOFF_FEEDS = f"{_STEP_CTES} SELECT * FROM final"

FEEDS_TO_TOP_COMPANIES = f"{_STEP_CTES} {top_companies('final')}"

FEEDS_TO_REPORT_SUITE = f"""
WITH layoff_records AS MATERIALIZED ({CLEAN_LAYOFF_FEEDS})
SELECT * FROM ({LAYOFF_REPORT_SUITE})
UNION ALL
SELECT 'summary', label, NULL, figure
FROM (SELECT * EXCLUDE (min_date, max_date) FROM ({LAYOFF_TABLE_SUMMARY}))
UNPIVOT (figure FOR label IN (COLUMNS(*)))
"""

CLEAN_FIRST_FEED = f"""
WITH layoff_feed_b AS (SELECT * FROM main.layoff_feed_b WHERE false)
SELECT * FROM ({CLEAN_LAYOFF_FEEDS})
"""

_KEYED_VERSION = f"""
*, ({_BASE_DEDUP_KEY}, total_laid_off, layoff_date) AS identity,
(percentage_laid_off, {key("stage")}, funds_raised_millions) AS content
"""

SECOND_FEED_CHANGE_SET = f"""
SELECT coalesce(n.company, o.company) AS company, coalesce(n.location, o.location) AS location,
       coalesce(n.industry, o.industry) AS industry,
       coalesce(n.total_laid_off, o.total_laid_off) AS total_laid_off,
       coalesce(n.layoff_date, o.layoff_date) AS layoff_date,
       coalesce(n.country, o.country) AS country,
       CASE WHEN o.identity IS NULL THEN 'added' WHEN n.identity IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       o.percentage_laid_off AS old_fraction, n.percentage_laid_off AS new_fraction,
       o.stage AS old_stage, n.stage AS new_stage,
       o.funds_raised_millions AS old_funds, n.funds_raised_millions AS new_funds
FROM (SELECT {_KEYED_VERSION} FROM ({CLEAN_FIRST_FEED})) o
FULL JOIN (SELECT {_KEYED_VERSION} FROM ({CLEAN_LAYOFF_FEEDS})) n
       ON o.identity IS NOT DISTINCT FROM n.identity
WHERE o.content IS DISTINCT FROM n.content
"""

CLEANING_STEP_AUDIT = _STEP_CTES + " UNION ALL ".join(f"""
    SELECT '{step}' AS step, count(*) AS row_count,
           count(*) - count(nullif(industry, '')) AS missing_industry,
           count(*) - count(nullif(stage, '')) AS missing_stage,
           count(*) - count(total_laid_off) AS missing_count,
           count(*) - count(funds_raised_millions) AS missing_funds,
           sum(total_laid_off)::BIGINT AS total_letgo
    FROM {step}
    """ for step in ("merged", "typed", "deduplicated", "filled", "final"))

DEDUP_KEEP_HIGHEST_FUNDS = _dedup_by_highest_funds("layoff_records")

STANDARDIZE_LABELS = _standardize("layoff_records")

APPLY_COMPANY_FIXES = _apply_corrections("layoff_records")

FILL_INDUSTRY_FROM_COMPANY = _fill_industry("layoff_records")

FILL_INDUSTRY_FROM_LIST = f"""
SELECT * REPLACE (coalesce(
    nullif(r.industry, ''),
    (SELECT max(fix.industry) FROM company_fixes fix
     WHERE {key("fix.company")} = {key("r.company")})) AS industry)
FROM layoff_records r
"""

FILL_FROM_SAME_EVENT = _fill_funds(f"({_fill_measures_and_stage('layoff_records')})")

DEDUP_FINAL_EVENTS = _dedup_by_layoff("layoff_records")

_UPSERT_CONDITION = f"""
{key("r.company")} = {key("w.company")} AND r.layoff_date = w.layoff_date
AND {key("r.location")} IS NOT DISTINCT FROM {key("w.location")}
"""

UPSERT_FEED_INTO_RECORDS = f"""
WITH winner AS (
    SELECT * FROM (SELECT *, NULL::INTEGER AS funds_raised_millions FROM ({RETYPE_FEED_ATOMICALLY}))
    WHERE company IS NOT NULL AND layoff_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key("company", "location")}, layoff_date
        ORDER BY total_laid_off DESC NULLS LAST, percentage_laid_off DESC NULLS LAST,
                 {TIE_BREAK_ORDER})
)
SELECT r.* REPLACE (
           coalesce(w.total_laid_off, r.total_laid_off) AS total_laid_off,
           coalesce(w.percentage_laid_off, r.percentage_laid_off) AS percentage_laid_off),
       CASE WHEN w.total_laid_off IS NOT NULL
             AND w.total_laid_off IS DISTINCT FROM r.total_laid_off THEN 'updated'
            WHEN w.percentage_laid_off IS NOT NULL
             AND w.percentage_laid_off IS DISTINCT FROM r.percentage_laid_off THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM layoff_records r LEFT JOIN winner w ON {_UPSERT_CONDITION}
UNION ALL
SELECT *, 'inserted' FROM winner w
WHERE NOT EXISTS (SELECT 1 FROM layoff_records r WHERE {_UPSERT_CONDITION})
"""
