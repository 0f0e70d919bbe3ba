SELECT entry_id, count(*) AS n_rows FROM salary_history WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1
