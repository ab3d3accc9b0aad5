"""DuckDB reference SQL for the final results of ``queries.streams``."""

from tidyforce.queries.cleaning_sql import CLEAN_LAYOFF_FEEDS, DEDUP_FINAL_EVENTS
from tidyforce.queries.reports_sql import MONTH_FIGURES
from tidyforce.queries.staff_changes_sql import (
    ACCEPTED_INSERTS,
    APPLY_DEMOGRAPHIC_UPDATES,
    HIRE_EMPLOYEES,
)

STREAM_CLEAN_FEEDS = CLEAN_LAYOFF_FEEDS

STREAM_DEDUP_RECORDS = DEDUP_FINAL_EVENTS

STREAM_MONTHLY_LAYOFFS = MONTH_FIGURES

STREAM_PROPAGATE_HIRES = HIRE_EMPLOYEES

STREAM_RETENTION_PURGE = f"""
SELECT * EXCLUDE (was_updated) FROM ({APPLY_DEMOGRAPHIC_UPDATES})
WHERE employee_id NOT IN (SELECT employee_id FROM employee_demographics WHERE age >= 60
                          UNION SELECT employee_id FROM demographic_updates WHERE age >= 60)
"""

STREAM_STAFF_LIFECYCLE = f"""
WITH hire AS ({ACCEPTED_INSERTS}),
person AS (
    SELECT employee_id, age, birth_date FROM employee_demographics
    UNION ALL BY NAME SELECT employee_id, inserted_at FROM hire
),
version AS (
    SELECT employee_id, age, birth_date FROM person
    UNION ALL BY NAME
    SELECT change.* FROM demographic_updates change JOIN person USING (employee_id)
    WHERE inserted_at IS NULL OR inserted_at <= updated_at
),
remaining AS (
    SELECT * FROM version
    QUALIFY (max(age) OVER (PARTITION BY employee_id) >= 60) IS NOT TRUE
        AND 1 = row_number() OVER (
            PARTITION BY employee_id ORDER BY updated_at DESC NULLS LAST, update_id DESC)
),
post AS (
    SELECT * FROM employee_salary UNION ALL SELECT * EXCLUDE (insert_id, inserted_at) FROM hire
)
SELECT post.*, remaining.employee_id IS NOT NULL AS has_demographics, age, birth_date
FROM post LEFT JOIN remaining ON remaining.employee_id = post.employee_id
"""
