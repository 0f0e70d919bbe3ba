SELECT DISTINCT ON (source_file, line_in_file) source_file, line_in_file, loaded_at, timesheet_id
FROM timesheet_feed
WHERE nullif(regexp_replace(timesheet_id, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NULL
