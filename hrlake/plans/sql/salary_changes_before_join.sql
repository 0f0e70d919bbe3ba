-- Salary changes dated before the employee's earliest join date.
WITH first_join AS (
  SELECT employee_id, min(join_date) AS first_join_date
  FROM employees WHERE employee_id IS NOT NULL AND join_date IS NOT NULL
  GROUP BY employee_id
)
SELECT s.entry_id, s.employee_id, s.change_date, s.old_salary, s.new_salary, f.first_join_date
FROM salary_history s JOIN first_join f ON s.employee_id = f.employee_id
WHERE s.change_date < f.first_join_date
