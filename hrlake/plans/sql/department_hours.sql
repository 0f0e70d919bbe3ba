SELECT d.department_name, count(*) AS n_entries, CAST(sum(t.hours_worked) AS DECIMAL(15,2)) AS total_hours
FROM timesheets t
JOIN employees e ON t.employee_id = e.employee_id
JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_name
