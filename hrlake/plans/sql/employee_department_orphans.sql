SELECT * FROM employees c WHERE c.department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.department_id = c.department_id)
