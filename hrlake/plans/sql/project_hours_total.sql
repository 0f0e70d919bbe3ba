SELECT project_id, count(*) AS n_entries, count(DISTINCT employee_id) AS n_employees,
  CAST(sum(hours_worked) AS DECIMAL(15,2)) AS total_hours
FROM timesheets WHERE project_id IS NOT NULL GROUP BY project_id
