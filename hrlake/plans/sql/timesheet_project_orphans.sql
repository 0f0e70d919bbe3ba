SELECT * FROM timesheets c WHERE c.project_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.project_id = c.project_id)
