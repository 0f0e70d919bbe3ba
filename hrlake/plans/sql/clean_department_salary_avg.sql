-- department_salary_avg over the distinct rows of its three tables.
WITH sh AS (SELECT DISTINCT * FROM salary_history),
e AS (SELECT DISTINCT * FROM employees),
d AS (SELECT DISTINCT * FROM departments),
j AS (
  SELECT d.department_name, CAST(sh.new_salary * 100 AS HUGEINT) AS cents
  FROM sh JOIN e ON sh.employee_id = e.employee_id JOIN d ON e.department_id = d.department_id
), g AS (
  SELECT department_name, sum(cents) AS total, count(cents) AS n FROM j GROUP BY department_name
)
SELECT department_name,
  CAST(CASE WHEN n > 0 THEN CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS avg_salary
FROM g
