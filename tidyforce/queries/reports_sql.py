"""DuckDB reference SQL for ``queries.reports``."""

from tidyforce.queries.sql_terms import key

_TOTAL = "sum(total_laid_off)::BIGINT"
_MONTH = "strftime(layoff_date, '%Y-%m') AS layoff_month"


def top_companies(table: str) -> str:
    """Build a query for each year's top five companies by total layoffs, using dense rank."""
    return f"""
    SELECT *, dense_rank() OVER (
        PARTITION BY layoff_year ORDER BY total_letgo DESC NULLS LAST)::INTEGER AS ranking
    FROM (SELECT min(r.company) AS company, min(nullif(r.industry, '')) AS industry,
                 year(layoff_date)::INTEGER AS layoff_year, {_TOTAL} AS total_letgo
          FROM {table} r
          WHERE layoff_date IS NOT NULL
          GROUP BY {key("r.company")}, layoff_year)
    QUALIFY ranking <= 5
    """


def _totals_by(*columns: str) -> str:
    select_list = ", ".join(f"min(r.{column}) AS {column}" for column in columns)
    group_keys = key(*(f"r.{column}" for column in columns))
    return f"SELECT {select_list}, {_TOTAL} AS total_letgo FROM layoff_records r GROUP BY {group_keys}"


LAYOFF_EXTREMES_AND_SPAN = """
SELECT max(total_laid_off) AS max_laid_off, max(percentage_laid_off) AS max_fraction,
       min(layoff_date) AS first_date, max(layoff_date) AS last_date
FROM layoff_records
"""

LAYOFFS_BY_INDUSTRY = _totals_by("industry")

LAYOFFS_BY_COUNTRY_INDUSTRY = _totals_by("country", "industry")

LAYOFFS_BY_STAGE = _totals_by("stage")

# DuckDB averages decimals as doubles, so use integer arithmetic for exact half-up rounding.
MEAN_FRACTION_BY_STAGE = f"""
SELECT stage, ((units + 50 * n) // nullif(100 * n, 0) * 0.01)::DECIMAL(4, 2) AS percent_letgo
FROM (SELECT min(r.stage) AS stage, sum((percentage_laid_off * 10000)::BIGINT)::BIGINT AS units,
             count(percentage_laid_off) AS n
      FROM layoff_records r GROUP BY {key("r.stage")})
"""

MONTH_FIGURES = f"""
SELECT *, sum(total_layoffs) OVER (ORDER BY layoff_month)::BIGINT AS running_total
FROM (SELECT {_MONTH}, count(*) AS reports, {_TOTAL} AS total_layoffs
      FROM layoff_records WHERE layoff_date IS NOT NULL GROUP BY layoff_month)
"""

MONTHLY_LAYOFFS = f"SELECT layoff_month, total_layoffs FROM ({MONTH_FIGURES})"

CUMULATIVE_MONTHLY_LAYOFFS = (
    f"SELECT layoff_month, running_total FROM ({MONTH_FIGURES})"
)

CUMULATIVE_LAYOFFS_BY_INDUSTRY = f"""
WITH dated AS (
    SELECT min(r.industry) OVER (PARTITION BY {key("r.industry")}) AS industry, {_MONTH},
           total_laid_off
    FROM layoff_records r WHERE layoff_date IS NOT NULL
)
SELECT *,
    sum(total_layoffs) OVER (PARTITION BY industry ORDER BY layoff_month)::BIGINT AS running_total,
    dense_rank() OVER (
        PARTITION BY layoff_month ORDER BY total_layoffs DESC NULLS LAST)::INTEGER AS month_rank
FROM (SELECT industry, layoff_month, {_TOTAL} AS total_layoffs FROM dated GROUP BY ALL)
"""

LAYOFFS_BY_COMPANY_YEAR = f"""
SELECT min(r.company) AS company, year(layoff_date)::INTEGER AS layoff_year,
       {_TOTAL} AS total_letgo
FROM layoff_records r
GROUP BY {key("r.company")}, layoff_year
"""

TOP_COMPANIES_PER_YEAR = top_companies("layoff_records")

LAYOFF_REPORT_SUITE = f"""
WITH bounds AS ({LAYOFF_EXTREMES_AND_SPAN})
SELECT 'extremes' AS report, 'count' AS label, NULL::VARCHAR AS detail,
       max_laid_off::DECIMAL(24, 4) AS figure FROM bounds
UNION ALL SELECT 'extremes', 'fraction', NULL, max_fraction FROM bounds
UNION ALL SELECT 'span', first_date::VARCHAR, last_date::VARCHAR, NULL FROM bounds
UNION ALL SELECT 'industry', industry, NULL, total_letgo FROM ({LAYOFFS_BY_INDUSTRY})
UNION ALL SELECT 'country_industry', * FROM ({LAYOFFS_BY_COUNTRY_INDUSTRY})
UNION ALL SELECT 'stage', stage, NULL, total_letgo FROM ({LAYOFFS_BY_STAGE})
UNION ALL SELECT 'stage_fraction', stage, NULL, percent_letgo FROM ({MEAN_FRACTION_BY_STAGE})
UNION ALL SELECT 'month', layoff_month, NULL, total_layoffs FROM ({MONTH_FIGURES})
UNION ALL SELECT 'cumulative', layoff_month, NULL, running_total FROM ({MONTH_FIGURES})
UNION ALL SELECT 'company_year', company, layoff_year::VARCHAR, total_letgo
          FROM ({LAYOFFS_BY_COMPANY_YEAR})
UNION ALL SELECT 'top_five', company, layoff_year::VARCHAR, total_letgo
          FROM ({TOP_COMPANIES_PER_YEAR})
"""

DASHBOARD_EXTRACT = f"""
SELECT {_MONTH}, min(r.country) AS country, min(r.industry) AS industry, min(r.stage) AS stage,
       count(*) AS reports, {_TOTAL} AS total_letgo,
       sum(percentage_laid_off)::DECIMAL(24, 4) AS fraction_sum,
       count(percentage_laid_off) AS fraction_count
FROM layoff_records r
GROUP BY layoff_month, {key("r.country", "r.industry", "r.stage")}
"""
