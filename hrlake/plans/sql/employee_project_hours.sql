SELECT employee_id, project_id, count(*) AS n_entries, CAST(sum(hours_worked) AS DECIMAL(15,2)) AS total_hours
FROM timesheets WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY employee_id, project_id
