SELECT entry_id, employee_id, change_date, old_salary, new_salary, previous_entry_id, previous_salary
FROM (
    SELECT *, lag(entry_id) OVER w AS previous_entry_id, lag(new_salary) OVER w AS previous_salary, row_number() OVER w AS nth
    FROM (SELECT DISTINCT * FROM salary_history)
    WHERE employee_id IS NOT NULL AND change_date IS NOT NULL
    WINDOW w AS (PARTITION BY employee_id ORDER BY change_date, entry_id NULLS FIRST, new_salary NULLS FIRST, old_salary NULLS FIRST)
)
WHERE nth > 1 AND old_salary IS DISTINCT FROM previous_salary
