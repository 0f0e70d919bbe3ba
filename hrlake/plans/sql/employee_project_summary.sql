SELECT e.first_name || ' ' || e.last_name AS employee_name, p.project_name, t.work_date, t.hours_worked
FROM timesheets t
JOIN employees e ON t.employee_id = e.employee_id
JOIN projects p ON t.project_id = p.project_id
