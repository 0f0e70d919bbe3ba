SELECT DISTINCT timesheet_id, employee_id, project_id, work_date, hours_worked FROM timesheets
