"""DuckDB SQL equivalents of the queries in ``queries.payroll``."""

from tidyforce.queries.sql_terms import key
from tidyforce.queries.staff_sql import AGE_STATS_BY_GENDER

_STAFF_SALARIES = f"""(
    SELECT person.*, occupation, salary, {key("gender")} AS gender_key
    FROM employee_salary JOIN employee_demographics person USING (employee_id)
)"""
_STAFF_SALARY_COLUMNS = "employee_id, first_name, last_name, gender, salary"
_IN_FINANCE = f"{key('department_name')} = 'finance'"
_RAISE = (
    "salary * CASE sign(salary::BIGINT - 50000) WHEN -1 THEN 0.05 WHEN 1 THEN 0.07 END"
)

STAFF_AGES_AND_OCCUPATIONS = (
    f"SELECT employee_id, age, occupation FROM {_STAFF_SALARIES}"
)

PAYROLL_WITH_DEMOGRAPHICS = """
SELECT post.*, person.employee_id AS dem_employee_id, person.first_name AS dem_first_name,
       person.last_name AS dem_last_name, age, gender, birth_date
FROM employee_salary post
LEFT JOIN employee_demographics person ON person.employee_id = post.employee_id
"""

YOUNG_HIGH_EARNERS = f"""
SELECT employee_id, gender, birth_date, salary FROM {_STAFF_SALARIES}
WHERE birth_date > DATE '1985-01-01' AND salary > 50000
"""

RAISES_AND_BONUSES = f"""
SELECT employee_id, first_name, last_name, salary, department_name,
       (salary + {_RAISE})::DECIMAL(14, 2) AS new_salary,
       if({_IN_FINANCE}, salary * 0.10, NULL)::DECIMAL(14, 2) AS bonus
FROM employee_salary LEFT JOIN departments ON dept_id = department_id
"""

DEPARTMENT_RAISE_BUDGET = f"""
SELECT department_id, department_name, count(*) AS posts,
       coalesce(sum(salary), 0)::BIGINT AS payroll,
       coalesce(sum({_RAISE}), 0)::DECIMAL(24, 2) AS raise_cost,
       if({_IN_FINANCE}, payroll * 0.10, 0)::DECIMAL(24, 2) AS bonus_cost
FROM employee_salary LEFT JOIN departments ON dept_id = department_id
GROUP BY department_id, department_name
"""

WELL_PAID_MANAGER_ROLES = f"""
SELECT min(post.occupation) AS occupation, avg(salary) AS avg_salary
FROM employee_salary post
WHERE contains({key("post.occupation")}, 'manager')
GROUP BY {key("post.occupation")}
HAVING sum(salary) > 75000 * count(salary)
"""

SALARY_STATS_BY_GENDER = f"""
SELECT min(gender) AS gender, avg(salary) AS avg_sal, max(salary) AS max_sal,
       min(salary) AS min_sal, count(salary) AS count_sal
FROM {_STAFF_SALARIES}
GROUP BY gender_key
"""

MEANS_OF_GENDER_GROUPS = f"""
SELECT (SELECT avg(max_age) FROM ({AGE_STATS_BY_GENDER})) AS mean_of_max_ages,
       (SELECT avg(avg_sal) FROM ({SALARY_STATS_BY_GENDER})) AS mean_of_mean_salaries
"""

SALARY_WITH_OVERALL_MEAN = """
SELECT employee_id, first_name, salary, avg(salary) OVER () AS overall_mean FROM employee_salary
"""

SALARY_WITH_GROUP_TOTALS = f"""
SELECT {_STAFF_SALARY_COLUMNS}, avg(salary) OVER peers AS gender_mean,
       sum(salary) OVER peers::BIGINT AS gender_total,
       (SELECT avg(salary) FROM employee_salary) AS overall_mean
FROM {_STAFF_SALARIES}
WINDOW peers AS (PARTITION BY gender_key)
"""

RUNNING_PAYROLL_BY_GENDER = f"""
SELECT {_STAFF_SALARY_COLUMNS},
       sum(salary) OVER (PARTITION BY gender_key ORDER BY employee_id)::BIGINT AS running_total
FROM {_STAFF_SALARIES}
"""

RUNNING_PAYROLL_OVERALL = f"""
SELECT {_STAFF_SALARY_COLUMNS}, sum(salary) OVER (ORDER BY employee_id)::BIGINT AS running_total
FROM {_STAFF_SALARIES}
"""

SALARY_RANKS_BY_GENDER = f"""
SELECT {_STAFF_SALARY_COLUMNS},
       row_number() OVER (
           PARTITION BY gender_key ORDER BY salary DESC NULLS LAST, employee_id) AS row_num,
       rank() OVER by_pay AS rank_num, dense_rank() OVER by_pay AS dense_rank_num
FROM {_STAFF_SALARIES}
WINDOW by_pay AS (PARTITION BY gender_key ORDER BY salary DESC NULLS LAST)
"""

SALARY_THRESHOLD_ROUTINES = """
SELECT * FROM (SELECT unnest([50000, 10000]) AS threshold, * FROM employee_salary)
WHERE salary >= threshold
"""

SALARY_LOOKUP_ROUTINE = """
SELECT first_name, last_name, salary FROM employee_salary WHERE employee_id = 2
"""
