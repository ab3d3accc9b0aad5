"""DuckDB SQL equivalents of the queries in ``queries.feeds``."""

from tidyforce.queries.sql_terms import (
    TIE_BREAK_ORDER,
    PARSED_COUNT,
    PARSED_DATE,
    PARSED_FRACTION,
    IS_COUNT_PARSEABLE,
    IS_DATE_PARSEABLE,
    IS_FRACTION_PARSEABLE,
    RECORD_COLUMNS,
    parse_date,
    parse_number,
    key,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

WELL_FORMED_CSV_LINES = f"""
SELECT *, [
    CASE WHEN field IN ('', 'NULL', '"NULL"') THEN NULL
         WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
         ELSE field END
    FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
] AS fields
FROM layoff_csv_lines
WHERE regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
"""

_FIELDS_BY_NAME = ", ".join(
    f"line.fields[list_position(header.names, '{name}')] AS {name}"
    for name in RECORD_COLUMNS.split(", ")
)

IMPORT_CSV_BY_HEADER = f"""
WITH line AS ({WELL_FORMED_CSV_LINES}),
header AS (SELECT *, [lower(field) FOR field IN fields] AS names FROM line WHERE line_no = 1)
SELECT file_name, {_FIELDS_BY_NAME}
FROM line JOIN header USING (file_name)
WHERE line.line_no > 1 AND line.line_text != header.line_text
  AND len(line.fields) = len(header.fields)
  AND list_has_any(header.names, string_split('{RECORD_COLUMNS}', ', '))
"""

FEED_SCHEMA_FIT = f"""
WITH declared AS (
    SELECT feed, column_name, if(column_type = 'VARCHAR', 'string', 'int') AS stored_type,
           CASE WHEN column_name IN ('total_laid_off', 'funds_raised_millions') THEN 'int'
                WHEN column_name = 'percentage_laid_off' THEN 'decimal(5,4)'
                WHEN column_name = 'layoff_date' THEN 'date'
                WHEN column_name NOT IN ('source_url', 'funds_raised', 'date_added') THEN 'string'
           END AS target_type
    FROM (SELECT 'layoff_feed_a' AS feed, * FROM (DESCRIBE layoff_feed_a)
          UNION ALL SELECT 'layoff_feed_b', * FROM (DESCRIBE layoff_feed_b))
),
cell AS (
    SELECT 'layoff_feed_a' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM layoff_feed_a)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'layoff_feed_b', * FROM layoff_feed_b
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT declared.feed, declared.column_name, stored_type, target_type,
       count(cell.feed) - count(content) AS null_values,
       count(*) FILTER (trim(content, ' ') = '') AS blank_values,
       count(*) FILTER (trim(content, ' ') != '' AND stored_type = 'string' AND CASE target_type
           WHEN 'int' THEN ({parse_number("content", "INTEGER")}) IS NULL
           WHEN 'decimal(5,4)' THEN ({parse_number("content", "DECIMAL(5, 4)")}) IS NULL
           WHEN 'date' THEN ({parse_date("content")}) IS NULL END) AS unfit_values
FROM declared LEFT JOIN cell USING (feed, column_name)
GROUP BY ALL
"""

_COMPLETENESS = """
count(*) AS total_rows, count(company) AS companies_entered,
count(layoff_date) AS dates_entered, count(location) AS locations_entered
"""

FEED_COMPLETENESS = f"""
SELECT 'layoff_feed_a' AS feed, {_COMPLETENESS} FROM layoff_feed_a
UNION ALL
SELECT 'layoff_feed_b', {_COMPLETENESS} FROM layoff_feed_b
"""

INVALID_COUNT_VALUES = f"""
SELECT min(total_laid_off) AS raw_value, count(*) AS row_count
FROM layoff_feed_b
WHERE NOT regexp_full_match(total_laid_off, '[0-9]+')
GROUP BY {key("total_laid_off")}
"""

FRACTION_TEXT_VALUES = f"""
SELECT min(percentage_laid_off) AS raw_text, count(*) AS row_count
FROM (SELECT percentage_laid_off FROM layoff_feed_a
      UNION ALL SELECT percentage_laid_off FROM layoff_feed_b)
GROUP BY {key("percentage_laid_off")}
"""

PARSE_MIXED_DATES = f"""
WITH texts AS (
    SELECT layoff_date AS raw_text, trim(layoff_date, ' ') AS t, count(*) AS row_count
    FROM (SELECT layoff_date FROM layoff_feed_a UNION ALL SELECT layoff_date FROM layoff_feed_b)
    GROUP BY ALL
),
attempts AS (
    SELECT *, {parse_date("t")} AS long_year,
           CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
                THEN try_strptime(t[:-3] || if(t[-2:] < '70', '20', '19') || t[-2:], '%m/%d/%Y')
           END::DATE AS short_year,
           CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND t >= '0001'
                THEN TRY_CAST(t AS DATE) END AS iso
    FROM texts
)
SELECT raw_text,
       CASE WHEN coalesce(t, '') = '' THEN 'missing'
            WHEN long_year IS NOT NULL THEN 'long_year'
            WHEN short_year IS NOT NULL THEN 'short_year'
            WHEN iso IS NOT NULL THEN 'iso'
            ELSE 'unreadable' END AS date_form,
       coalesce(long_year, short_year, iso) AS parsed_date, row_count
FROM attempts
"""

FEED_DISAGREEMENTS = f"""
WITH report AS (
    SELECT 'a' AS feed, trim(company, ' ') AS name, {PARSED_DATE} AS day, total_laid_off AS n
    FROM layoff_feed_a raw
    UNION ALL
    SELECT 'b', trim(company, ' '), {PARSED_DATE}, {PARSED_COUNT} FROM layoff_feed_b raw
)
SELECT min(name) AS company, day AS layoff_date,
       max(n) FILTER (feed = 'a') AS count_a, max(n) FILTER (feed = 'b') AS count_b,
       count_b::BIGINT - count_a AS difference
FROM report
WHERE name != '' AND day IS NOT NULL AND n IS NOT NULL
GROUP BY {key("name")}, day
HAVING count_a != count_b
"""

ALIGNED_FEED_B = f"""
SELECT company, location, industry, {PARSED_COUNT} AS total_laid_off, percentage_laid_off,
       layoff_date, stage, country, NULL::INTEGER AS funds_raised_millions
FROM layoff_feed_b raw
WHERE {IS_COUNT_PARSEABLE}
"""

MERGE_LAYOFF_FEEDS = f"""
SELECT * FROM (SELECT {RECORD_COLUMNS} FROM layoff_feed_a UNION ALL {ALIGNED_FEED_B})
QUALIFY 1 = row_number() OVER (
    PARTITION BY {key("company", "location", "industry", "stage", "country")},
                 {key("percentage_laid_off", "layoff_date")}, total_laid_off, funds_raised_millions
    ORDER BY {TIE_BREAK_ORDER})
"""

MERGE_RECONCILIATION = f"""
SELECT 'feed_a' AS step, count(*) AS row_count, count(company) AS companies_entered
FROM layoff_feed_a
UNION ALL SELECT 'feed_b', count(*), count(company) FROM layoff_feed_b
UNION ALL SELECT 'feed_b_aligned', count(*), count(company) FROM ({ALIGNED_FEED_B})
UNION ALL SELECT 'merged', count(*), count(company) FROM ({MERGE_LAYOFF_FEEDS})
"""

RETYPE_FEED_ATOMICALLY = f"""
SELECT company, replace(location, ', Non-U.S.', '') AS location, industry,
       {PARSED_COUNT} AS total_laid_off, {PARSED_FRACTION} AS percentage_laid_off,
       {PARSED_DATE} AS layoff_date, stage, country
FROM layoff_feed_b raw
WHERE {IS_COUNT_PARSEABLE} AND {IS_FRACTION_PARSEABLE} AND {IS_DATE_PARSEABLE}
"""
