"""DuckDB reference SQL for ``queries.staff``."""

from tidyforce.queries.sql_terms import key

STAFF_COMPOUND_FILTER = f"""
SELECT * FROM employee_demographics
WHERE {key("gender")} != 'female' AND (birth_date > DATE '1985-01-01' OR employee_id < 10)
"""

STAFF_BORN_IN_YEAR = """
SELECT employee_id, first_name, last_name, birth_date, age, age::BIGINT + 10 AS age_in_ten_years
FROM employee_demographics
WHERE year(birth_date) = 1989
"""

STAFF_NAME_FIELDS = f"""
SELECT employee_id, strlen(name)::INTEGER AS name_bytes, upper(name) AS upper_name,
       trim(name, ' ') AS trimmed_name, name[:4] AS first_four, right(name, 4) AS last_four,
       name[3:4] AS third_and_fourth, replace(name, 'a', 'z') AS replaced_name,
       CASE WHEN name IS NOT NULL THEN coalesce(list_min([
           i FOR i IN generate_series(1, length(name))
           IF {key("name[i]")} = 'a' AND starts_with({key("name[i:]")}, 'an')
       ]), 0) END::INTEGER AS an_position,
       name || ' ' || last_name AS full_name, strftime(birth_date, '%m') AS birth_month
FROM (SELECT *, first_name AS name FROM employee_demographics)
"""

FIRST_NAMES_BY_LENGTH = """
SELECT first_name, strlen(first_name)::INTEGER AS name_bytes FROM employee_demographics
"""

STAFF_AGE_BANDS = """
SELECT employee_id, first_name, last_name,
       CASE WHEN age <= 30 THEN 'Young' WHEN age <= 50 THEN 'Old'
            WHEN age IS NOT NULL THEN 'On Death''s Door' END AS age_range
FROM employee_demographics
"""

ALL_STAFF_NAMES = """
SELECT first_name, last_name
FROM (FROM employee_demographics UNION ALL BY NAME FROM employee_salary)
"""

LABELLED_STAFF_COHORTS = f"""
WITH labelled AS (
    SELECT first_name, last_name,
           CASE WHEN age > 40 AND {key("gender")} = 'male' THEN 'Old Man'
                WHEN age > 40 AND {key("gender")} = 'female' THEN 'Old Lady'
                WHEN salary > 70000 THEN 'highly paid employee' END AS label
    FROM (FROM employee_demographics UNION ALL BY NAME FROM employee_salary)
)
SELECT * FROM labelled
WHERE label IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY {key("first_name", "last_name")}, label
                               ORDER BY first_name, last_name)
"""

SORTED_STAFF_ROSTER = f"""
SELECT row_number() OVER (
    ORDER BY {key("gender")} NULLS FIRST, age DESC NULLS LAST, employee_id) AS roster_position, *
FROM employee_demographics
"""

THIRD_OLDEST_EMPLOYEE = """
SELECT * FROM employee_demographics
QUALIFY row_number() OVER (ORDER BY age DESC NULLS LAST, employee_id) = 3
"""

STAFF_DIRECTORY = """
SELECT person.*, occupation, salary, department_id, department_name
FROM employee_salary
JOIN employee_demographics person USING (employee_id)
JOIN departments ON dept_id = department_id
"""

NEXT_ID_GIFT_PAIRS = """
SELECT giver.employee_id AS giver_id, giver.first_name AS giver_first_name,
       giver.last_name AS giver_last_name, receiver.employee_id AS receiver_id,
       receiver.first_name AS receiver_first_name, receiver.last_name AS receiver_last_name
FROM employee_salary giver
JOIN employee_salary receiver ON receiver.employee_id = giver.employee_id::HUGEINT + 1
"""

DEPARTMENT_MEMBERS = """
SELECT * FROM employee_demographics
SEMI JOIN (FROM employee_salary WHERE dept_id = 1) USING (employee_id)
"""

DEPARTMENT_OCCUPATION_LISTS = f"""
SELECT department_id, department_name, string_agg(role, ',' ORDER BY role) AS occupations,
       count(role) AS occupation_count
FROM departments LEFT JOIN (
    SELECT dept_id, min(occupation) AS role FROM employee_salary
    WHERE occupation != '' GROUP BY dept_id, {key("occupation")}
) ON dept_id = department_id
GROUP BY department_id, department_name
"""

AGE_STATS_BY_GENDER = f"""
SELECT min(person.gender) AS gender, avg(age) AS avg_age, max(age) AS max_age,
       min(age) AS min_age, count(age) AS age_count, coalesce(avg_age > 40, false) AS mean_over_40
FROM employee_demographics person
GROUP BY {key("person.gender")}
"""

DISTINCT_GENDERS = f"SELECT gender FROM ({AGE_STATS_BY_GENDER})"

GENDERS_ABOVE_MEAN_AGE = (
    f"SELECT gender, avg_age FROM ({AGE_STATS_BY_GENDER}) WHERE mean_over_40"
)
