WITH stexts AS (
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
), counts AS (SELECT path, count(*) AS n, count(*) FILTER (WHERE is_block) AS b FROM stmts GROUP BY path)
SELECT CASE WHEN contains(upper(f.path), 'TABLES') THEN 'TABLES' WHEN contains(upper(f.path), 'VIEWS') THEN 'VIEWS' WHEN contains(upper(f.path), 'PROCEDURES') THEN 'PROCEDURES' WHEN contains(upper(f.path), 'TRIGGERS') THEN 'TRIGGERS' END AS category, CAST(CASE WHEN contains(upper(f.path), 'TABLES') THEN 1 WHEN contains(upper(f.path), 'VIEWS') THEN 2 WHEN contains(upper(f.path), 'PROCEDURES') THEN 3 WHEN contains(upper(f.path), 'TRIGGERS') THEN 4 END AS INTEGER) AS category_rank, count(*) AS n_files, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_statements, CAST(coalesce(sum(b), 0) AS BIGINT) AS n_blocks FROM script_files f LEFT JOIN counts USING (path) GROUP BY ALL
