WITH days AS (
    SELECT DISTINCT employee_id, work_date FROM timesheets
    WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked > 0
), starts AS (
    SELECT employee_id, work_date AS start_date FROM days d
    WHERE NOT EXISTS (FROM days x WHERE x.employee_id = d.employee_id AND x.work_date = d.work_date - 1)
), ends AS (
    SELECT employee_id, work_date AS end_date FROM days d
    WHERE NOT EXISTS (FROM days x WHERE x.employee_id = d.employee_id AND x.work_date = d.work_date + 1)
), streaks AS (
    SELECT employee_id, start_date, min(end_date) AS end_date
    FROM starts JOIN ends USING (employee_id) WHERE end_date >= start_date GROUP BY ALL
)
SELECT employee_id, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS n_days, n_streaks
FROM (SELECT *, count(*) OVER (PARTITION BY employee_id) AS n_streaks FROM streaks)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY end_date - start_date DESC, end_date DESC) = 1
