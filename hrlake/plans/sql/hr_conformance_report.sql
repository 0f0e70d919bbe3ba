SELECT 'departments' AS table_name, 'null_key' AS check_name, 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL) AS n_violations FROM departments
UNION ALL SELECT 'employees', 'null_key', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM employees
UNION ALL SELECT 'projects', 'null_key', 'project_id', count(*) FILTER (WHERE project_id IS NULL) FROM projects
UNION ALL SELECT 'salary_history', 'null_key', 'entry_id', count(*) FILTER (WHERE entry_id IS NULL) FROM salary_history
UNION ALL SELECT 'timesheets', 'null_key', 'timesheet_id', count(*) FILTER (WHERE timesheet_id IS NULL) FROM timesheets
UNION ALL SELECT 'departments', 'duplicate_key', 'department_id', count(*) FROM (SELECT department_id FROM departments WHERE department_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'employees', 'duplicate_key', 'employee_id', count(*) FROM (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'projects', 'duplicate_key', 'project_id', count(*) FROM (SELECT project_id FROM projects WHERE project_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'salary_history', 'duplicate_key', 'entry_id', count(*) FROM (SELECT entry_id FROM salary_history WHERE entry_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'timesheets', 'duplicate_key', 'timesheet_id', count(*) FROM (SELECT timesheet_id FROM timesheets WHERE timesheet_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'employees', 'orphan', 'department_id', count(*) FROM employees c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
UNION ALL SELECT 'salary_history', 'orphan', 'employee_id', count(*) FROM salary_history c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL SELECT 'timesheets', 'orphan', 'employee_id', count(*) FROM timesheets c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
UNION ALL SELECT 'timesheets', 'orphan', 'project_id', count(*) FROM timesheets c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = c.project_id)
UNION ALL SELECT 'departments', 'too_long', 'department_name', count(*) FILTER (WHERE length(department_name) > 100) FROM departments
UNION ALL SELECT 'employees', 'too_long', 'first_name', count(*) FILTER (WHERE length(first_name) > 50) FROM employees
UNION ALL SELECT 'employees', 'too_long', 'last_name', count(*) FILTER (WHERE length(last_name) > 50) FROM employees
UNION ALL SELECT 'projects', 'too_long', 'project_name', count(*) FILTER (WHERE length(project_name) > 100) FROM projects
