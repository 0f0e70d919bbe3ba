-- Timesheet rows with negative hours or more than 24 hours.
SELECT timesheet_id, employee_id, project_id, work_date, hours_worked
FROM timesheets
WHERE hours_worked < 0 OR hours_worked > 24
