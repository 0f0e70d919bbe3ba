WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(change_date)), date_trunc('month', max(change_date)), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM salary_history
), changes AS (
    SELECT employee_id, change_date, arg_max(new_salary, (entry_id, new_salary)) AS salary
    FROM salary_history
    WHERE employee_id IS NOT NULL AND change_date IS NOT NULL AND new_salary IS NOT NULL
    GROUP BY ALL
), staff AS (
    SELECT DISTINCT employee_id, department_name FROM employees JOIN departments USING (department_id)
), paid AS (
    SELECT m.month, s.department_name, s.employee_id, c.salary
    FROM (SELECT *, last_day(month) AS day FROM months, staff) AS m
    ASOF JOIN changes c ON m.employee_id = c.employee_id AND m.day >= c.change_date
    JOIN staff s ON s.employee_id = m.employee_id AND s.department_name IS NOT DISTINCT FROM m.department_name
)
SELECT month, department_name, count(*) AS n_employees,
    CAST(CAST((2 * CAST(sum(salary) * 100 AS HUGEINT) + 12) // 24 AS DECIMAL(32, 0)) / 100 AS DECIMAL(30, 2)) AS payroll
FROM paid GROUP BY ALL
