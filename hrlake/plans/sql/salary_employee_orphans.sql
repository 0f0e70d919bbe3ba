SELECT * FROM salary_history c WHERE c.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = c.employee_id)
