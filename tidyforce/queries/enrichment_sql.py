"""DuckDB SQL equivalent of the only query in ``queries.enrichment`` expressible in plain SQL."""

from tidyforce.queries.sql_terms import key

ASSIGN_COMPANY_IDS = f"""
SELECT row_number() OVER (ORDER BY min(name)) AS company_id, min(name) AS company,
       count(*) AS reports
FROM (SELECT trim(company, ' ') AS name FROM layoff_records)
WHERE name != ''
GROUP BY {key("name")}
"""
