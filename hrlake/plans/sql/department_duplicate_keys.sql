SELECT department_id, count(*) AS n_rows FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
