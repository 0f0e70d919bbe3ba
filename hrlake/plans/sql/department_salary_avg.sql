-- Mean of recorded new salaries per department name, in integer cents,
-- rounded once with halves away from zero.
WITH j AS (
  SELECT d.department_name, CAST(s.new_salary * 100 AS HUGEINT) AS cents
  FROM salary_history s
  JOIN employees e ON s.employee_id = e.employee_id
  JOIN departments d ON e.department_id = d.department_id
), g AS (
  SELECT department_name, sum(cents) AS total, count(cents) AS n FROM j GROUP BY department_name
)
SELECT department_name,
  CAST(CASE WHEN n > 0 THEN CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS avg_salary
FROM g
