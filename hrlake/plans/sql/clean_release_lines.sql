WITH clean_lines AS (
  SELECT line_no, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS path FROM release_lines
), cleaned AS (SELECT * FROM clean_lines WHERE path <> ''),
categorized AS (
  SELECT line_no, path,
    CASE WHEN contains(upper(path), 'TABLES') THEN 'TABLES' WHEN contains(upper(path), 'VIEWS') THEN 'VIEWS'
         WHEN contains(upper(path), 'PROCEDURES') THEN 'PROCEDURES' WHEN contains(upper(path), 'TRIGGERS') THEN 'TRIGGERS' END AS category,
    CASE WHEN contains(upper(path), 'TABLES') THEN 1 WHEN contains(upper(path), 'VIEWS') THEN 2
         WHEN contains(upper(path), 'PROCEDURES') THEN 3 WHEN contains(upper(path), 'TRIGGERS') THEN 4 END AS category_rank
  FROM cleaned
), cats AS (SELECT * FROM categorized WHERE category IS NOT NULL)
SELECT line_no, path FROM cleaned
