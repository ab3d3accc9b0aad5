"""DuckDB reference SQL for ``queries.staff_changes``."""

from tidyforce.queries.sql_terms import key

VALID_SALARY_ROW = """(
    employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND greatest(length(first_name), length(last_name), length(occupation)) <= 50
)"""

_VALID_DEMOGRAPHICS_ROW = """(
    employee_id IS NOT NULL AND greatest(length(first_name), length(last_name), 0) <= 50
    AND greatest(length(gender), 0) <= 10
)"""

_VALID_DEPARTMENT_ROW = (
    "(department_id IS NOT NULL AND (length(department_name) <= 50) IS TRUE)"
)

BUILD_STAFF_DATABASE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER ({is_valid}) AS rows_loaded,
           count(*) FILTER (NOT {is_valid}) AS rows_rejected,
           count(DISTINCT {id_column}) FILTER ({is_valid}) AS distinct_ids,
           max({id_column}) FILTER ({is_valid}) AS max_id
    FROM {table}
    """
    for table, id_column, is_valid in (
        ("employee_demographics", "employee_id", _VALID_DEMOGRAPHICS_ROW),
        ("employee_salary", "employee_id", VALID_SALARY_ROW),
        ("departments", "department_id", _VALID_DEPARTMENT_ROW),
    )
)

HIRE_CONSTRAINT_VIOLATIONS = """
SELECT insert_id, column_name, 'missing' AS violation
FROM (SELECT * REPLACE (employee_id::VARCHAR AS employee_id) FROM salary_inserts)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (employee_id, first_name, last_name))
WHERE content IS NULL
UNION
SELECT insert_id, column_name, 'too_long'
FROM salary_inserts UNPIVOT (content FOR column_name IN (first_name, last_name, occupation))
WHERE length(content) > 50
UNION
SELECT insert_id, 'employee_id', 'duplicate_key'
FROM salary_inserts
WHERE employee_id IN (SELECT employee_id FROM employee_demographics)
   OR employee_id IN (SELECT employee_id FROM salary_inserts
                      GROUP BY employee_id HAVING count(DISTINCT insert_id) > 1)
"""

APPLY_DEMOGRAPHIC_UPDATES = """
SELECT person.* REPLACE (
           if(update_id IS NULL, person.age, latest.age) AS age,
           if(update_id IS NULL, person.birth_date, latest.birth_date) AS birth_date),
       update_id IS NOT NULL AS was_updated
FROM employee_demographics person LEFT JOIN (
    SELECT * FROM demographic_updates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY updated_at DESC, update_id DESC)
) latest USING (employee_id)
"""

PURGE_RETIREES = "SELECT * FROM employee_demographics WHERE age < 60 OR age IS NULL"

ACCEPTED_INSERTS = f"""
SELECT * FROM salary_inserts
WHERE {VALID_SALARY_ROW} AND employee_id NOT IN (SELECT employee_id FROM employee_demographics)
QUALIFY 1 = row_number() OVER (PARTITION BY employee_id ORDER BY inserted_at, insert_id)
"""

HIRE_EMPLOYEES = f"""
SELECT * FROM employee_demographics
UNION ALL BY NAME
SELECT employee_id, first_name, last_name FROM ({ACCEPTED_INSERTS})
"""

UPDATE_STAFF_WHERE = f"""
SELECT * REPLACE (if({key("first_name")} = 'feva', 64, age) AS age,
                  if({key("first_name")} = 'feva', DATE '1960-08-24', birth_date) AS birth_date)
FROM employee_demographics
"""

MAINTAIN_STAFF_DATABASE = f"""
WITH employee_demographics AS (SELECT * FROM main.employee_demographics WHERE {_VALID_DEMOGRAPHICS_ROW}),
working AS (SELECT * FROM ({HIRE_EMPLOYEES}) WHERE age < 60 OR age IS NULL),
corrected AS (
    WITH employee_demographics AS (SELECT * FROM working) {APPLY_DEMOGRAPHIC_UPDATES}
),
post AS (
    SELECT * FROM employee_salary WHERE {VALID_SALARY_ROW}
    UNION ALL SELECT * EXCLUDE (insert_id, inserted_at) FROM ({ACCEPTED_INSERTS})
)
SELECT 'employee_demographics' AS table_name, * EXCLUDE (was_updated)
FROM corrected WHERE age < 60 OR age IS NULL
UNION ALL BY NAME SELECT 'employee_salary' AS table_name, * FROM post
UNION ALL BY NAME SELECT 'departments' AS table_name, * FROM departments WHERE {_VALID_DEPARTMENT_ROW}
"""
