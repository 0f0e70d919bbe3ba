SELECT timesheet_id, count(*) AS n_rows FROM timesheets WHERE timesheet_id IS NOT NULL GROUP BY timesheet_id HAVING count(*) > 1
