"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from tidyforce.queries.sql_terms import TIE_BREAK_ORDER, key

COLUMN_VALUE_DOMAINS = f"""
SELECT column_name, min(spelling) AS label, count(*) AS row_count,
       count(DISTINCT spelling) AS spellings
FROM layoff_records
UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (industry, location, country, stage))
GROUP BY column_name, {key("spelling")}
"""

TEXT_LENGTH_STATS = """
SELECT 'company' AS column_name, max(strlen(company))::INTEGER AS max_bytes,
       avg(strlen(company)) AS mean_bytes
FROM layoff_records
UNION ALL
SELECT 'industry', max(strlen(industry))::INTEGER, avg(strlen(industry)) FROM layoff_records
"""

LAYOFF_TABLE_SUMMARY = """
SELECT count(*) AS records, count(company) AS companies, count(stage) AS non_null_stages,
       count(location) AS locations, min(layoff_date) AS min_date, max(layoff_date) AS max_date,
       count(total_laid_off) AS non_null_layoffs, count(funds_raised_millions) AS non_null_funds
FROM layoff_records
"""

ODD_CHARACTER_LOCATIONS = """
SELECT company, location FROM layoff_records WHERE NOT regexp_full_match(location, '[A-Za-z ''.-]*')
"""

PADDED_COMPANY_NAMES = """
SELECT company, trim(company, ' ') AS trimmed, count(*) AS reports
FROM layoff_records
WHERE company LIKE ' %' OR company LIKE '% '
GROUP BY company
"""

INDUSTRY_VARIANT_REPORTS = f"""
SELECT company, industry, stage, 'Crypto' AS standard_industry
FROM layoff_records
WHERE starts_with({key("industry")}, 'crypto')
"""

UNITED_STATES_SPELLINGS = f"""
SELECT min(r.country) AS country, count(*) AS row_count
FROM layoff_records r
WHERE starts_with({key("r.country")}, 'united states')
GROUP BY {key("r.country")}
"""

SURPLUS_DUPLICATE_ROWS = f"""
SELECT *, row_number() OVER (
    PARTITION BY {key("company", "location", "industry", "stage", "country")},
                 total_laid_off, percentage_laid_off, layoff_date
    ORDER BY funds_raised_millions DESC NULLS LAST, {TIE_BREAK_ORDER}) AS row_num
FROM layoff_records
QUALIFY row_num > 1
"""

_SAME_DAY_KEY = f"{key('company', 'location', 'industry', 'country')}, layoff_date"

COMPANIES_WITH_REPEATED_REPORTS = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY {_SAME_DAY_KEY}, {key("stage")}) AS same_stage,
              count(*) OVER (PARTITION BY {_SAME_DAY_KEY}, total_laid_off) AS same_count
    FROM layoff_records
    WHERE company IS NOT NULL
)
SELECT * EXCLUDE (same_stage, same_count),
       max(same_stage) OVER firm >= 3 AS has_triple,
       max(same_count) OVER firm >= 2 AS has_same_count
FROM sized
WINDOW firm AS (PARTITION BY {key("company")})
QUALIFY has_triple OR has_same_count
"""

ROWS_OF_INCOMPLETE_COMPANIES = f"""
SELECT *, bool_or(coalesce(industry, '') = '') OVER firm AS lacks_industry,
          bool_or(layoff_date IS NULL) OVER firm AS lacks_date,
          bool_or({key("stage")} IS NOT DISTINCT FROM 'unknown') OVER firm AS unknown_stage
FROM layoff_records
WHERE company IS NOT NULL
WINDOW firm AS (PARTITION BY {key("company")})
QUALIFY lacks_industry OR lacks_date OR unknown_stage
"""

ROWS_WITHOUT_MEASURES = """
SELECT company, location, total_laid_off, percentage_laid_off, funds_raised_millions
FROM layoff_records
WHERE coalesce(total_laid_off, percentage_laid_off) IS NULL
"""

ROWS_WITHOUT_INDUSTRY = """
SELECT company, location, layoff_date, total_laid_off, industry
FROM layoff_records
WHERE coalesce(industry, '') = ''
"""

ROWS_WITHOUT_STAGE = """
SELECT company, location, layoff_date, total_laid_off, stage
FROM layoff_records
WHERE coalesce(stage, '') = ''
"""

_NUMBERED_REPORTS = f"SELECT *, {key('company')} AS firm, row_number() OVER () AS id FROM layoff_records"

INDUSTRY_DONOR_PAIRS = f"""
WITH report AS MATERIALIZED ({_NUMBERED_REPORTS})
SELECT gap.company, gap.location, gap.layoff_date,
       min(donor.industry) AS donor_industry, count(*) AS donor_rows
FROM report gap JOIN report donor USING (firm)
WHERE coalesce(gap.industry, '') = '' AND donor.industry != ''
GROUP BY gap.id, gap.company, gap.location, gap.layoff_date, {key("donor.industry")}
"""

EVENT_DONOR_PAIRS = f"""
WITH report AS MATERIALIZED ({_NUMBERED_REPORTS}),
pair AS (
    SELECT gap.*, if(gap.total_laid_off IS NULL, donor.total_laid_off, NULL) AS given_count,
           if(gap.percentage_laid_off IS NULL, donor.percentage_laid_off, NULL) AS given_fraction
    FROM report gap JOIN report donor USING (firm, layoff_date)
)
SELECT company, location, layoff_date, total_laid_off, percentage_laid_off, count(*) AS donor_rows,
       min(given_count) AS min_count, max(given_count) AS max_count,
       min(given_fraction) AS min_fraction, max(given_fraction) AS max_fraction
FROM pair
WHERE given_count IS NOT NULL OR given_fraction IS NOT NULL
GROUP BY id, company, location, layoff_date, total_laid_off, percentage_laid_off
"""

MULTI_LOCATION_DOUBLE_COUNTS = f"""
SELECT min(name) AS company, layoff_date, total_laid_off,
       count(DISTINCT {key("location")}) AS locations, count(*) AS reports,
       total_laid_off * (locations - 1) AS possible_excess
FROM (SELECT *, trim(company, ' ') AS name FROM layoff_records)
WHERE name IS NOT NULL AND layoff_date IS NOT NULL AND total_laid_off IS NOT NULL
  AND location != ''
GROUP BY {key("name")}, layoff_date, total_laid_off
HAVING locations >= 2
"""
