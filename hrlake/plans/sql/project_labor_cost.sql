WITH changes AS (
    SELECT employee_id, change_date, arg_max(new_salary, (entry_id, new_salary)) AS salary
    FROM salary_history
    WHERE employee_id IS NOT NULL AND change_date IS NOT NULL AND new_salary IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT t.project_id, CAST(t.hours_worked * 100 AS HUGEINT) * CAST(c.salary * 100 AS HUGEINT) AS units
    FROM timesheets t ASOF LEFT JOIN changes c
        ON t.employee_id = c.employee_id AND t.work_date >= c.change_date
    WHERE t.project_id IS NOT NULL
), costs AS (
    SELECT project_id, sum(units) AS units, count(*) - count(units) AS n_unpriced FROM priced GROUP BY 1
), amounts AS (
    SELECT project_id, n_unpriced,
        CAST(CAST(sign(units) * ((2 * abs(units) + 208000) // 416000) AS DECIMAL(32, 0)) / 100 AS DECIMAL(30, 2)) AS cost
    FROM costs
)
SELECT project_id, cost, n_unpriced, budget, CAST(budget - cost AS DECIMAL(30, 2)) AS remaining
FROM amounts LEFT JOIN (SELECT project_id, max(budget) AS budget FROM projects GROUP BY 1) USING (project_id)
