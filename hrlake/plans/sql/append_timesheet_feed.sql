-- Timesheets plus every clean feed line.
WITH lines AS (SELECT DISTINCT ON (source_file, line_in_file) * FROM timesheet_feed),
s AS (
  SELECT source_file, line_in_file, loaded_at,
    timesheet_id AS raw_timesheet_id, employee_id AS raw_employee_id, project_id AS raw_project_id,
    work_date AS raw_work_date, hours_worked AS raw_hours_worked,
    nullif(regexp_replace(timesheet_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s_ts,
    nullif(regexp_replace(employee_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s_emp,
    nullif(regexp_replace(project_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s_proj,
    nullif(regexp_replace(work_date, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s_date,
    nullif(regexp_replace(hours_worked, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS s_hours
  FROM lines
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_ts, '-?[0-9]+') THEN try_cast(s_ts AS BIGINT) END AS timesheet_id,
    CASE WHEN regexp_full_match(s_emp, '-?[0-9]+') THEN try_cast(s_emp AS BIGINT) END AS employee_id,
    CASE WHEN regexp_full_match(s_proj, '-?[0-9]+') THEN try_cast(s_proj AS BIGINT) END AS project_id,
    CASE WHEN regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND s_date NOT LIKE '0000%' THEN CAST(try_strptime(s_date, '%Y-%m-%d') AS DATE) END AS work_date,
    CASE WHEN regexp_full_match(s_hours, '-?[0-9]+([.][0-9]+)?') AND abs(try_cast(s_hours AS DECIMAL(38,2))) <= 999.99 THEN CAST(try_cast(s_hours AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS hours_worked
  FROM s
), conformed AS (
  SELECT *, list_filter([
    CASE WHEN s_ts IS NULL OR timesheet_id IS NULL THEN 'timesheet_id' END,
    CASE WHEN s_emp IS NOT NULL AND employee_id IS NULL THEN 'employee_id' END,
    CASE WHEN s_proj IS NOT NULL AND project_id IS NULL THEN 'project_id' END,
    CASE WHEN s_date IS NOT NULL AND work_date IS NULL THEN 'work_date' END,
    CASE WHEN s_hours IS NOT NULL AND hours_worked IS NULL THEN 'hours_worked' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM t
), clean AS (
  SELECT source_file, line_in_file, loaded_at, timesheet_id, employee_id, project_id, work_date, hours_worked
  FROM conformed WHERE len(errors) = 0
), winners AS (
  SELECT timesheet_id, employee_id, project_id, work_date, hours_worked FROM (
    SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY loaded_at DESC, line_in_file DESC, source_file DESC) AS rn
    FROM clean) WHERE rn = 1
), merged AS (
  SELECT timesheet_id, employee_id, project_id, work_date, hours_worked FROM timesheets t
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.timesheet_id = t.timesheet_id)
  UNION ALL SELECT * FROM winners
)
SELECT timesheet_id, employee_id, project_id, work_date, hours_worked FROM timesheets UNION ALL SELECT timesheet_id, employee_id, project_id, work_date, hours_worked FROM clean
