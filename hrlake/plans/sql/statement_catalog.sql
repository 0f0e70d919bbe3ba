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
), cats AS (SELECT * FROM categorized WHERE category IS NOT NULL), stexts AS (
  SELECT path, replace(replace(sql_text, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS txt FROM script_files
), pieces AS (
  SELECT path, true AS is_block, txt AS stmt, 1 AS pos FROM stexts WHERE contains(lower(txt), 'create or replace procedure')
  UNION ALL
  SELECT path, false, regexp_replace(piece, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), pos FROM (
    SELECT path, unnest(string_split_regex(txt, ';[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n')) AS piece,
           unnest(range(1, len(string_split_regex(txt, ';[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n')) + 1)) AS pos
    FROM stexts WHERE NOT contains(lower(txt), 'create or replace procedure'))
), stmts AS (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY pos) AS INTEGER) AS stmt_no, stmt, is_block
  FROM pieces WHERE stmt <> ''
)
SELECT c.category, CAST(c.category_rank AS INTEGER) AS category_rank, c.line_no, c.path, s.stmt_no, s.stmt, s.is_block, (starts_with(lower(s.stmt), 'use') OR contains(lower(s.stmt), 'create') OR contains(lower(s.stmt), 'insert')) AS is_recognized, substring(s.stmt, 1, 60) AS preview FROM cats c JOIN stmts s ON c.path = s.path ORDER BY c.category_rank, c.line_no, s.stmt_no
