SELECT employee_id, count(*) AS n_rows FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
