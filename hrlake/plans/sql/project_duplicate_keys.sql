SELECT project_id, count(*) AS n_rows FROM projects WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1
