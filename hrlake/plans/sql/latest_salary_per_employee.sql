SELECT employee_id, entry_id, change_date, old_salary, new_salary FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_date IS NULL,
    change_date DESC, entry_id DESC, new_salary DESC NULLS LAST, old_salary DESC NULLS LAST) AS rn
  FROM salary_history WHERE employee_id IS NOT NULL
) WHERE rn = 1
