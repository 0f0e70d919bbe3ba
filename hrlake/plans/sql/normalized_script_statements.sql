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
)
SELECT path, stmt_no, array_to_string(list_transform(regexp_extract_all(stmt, '(?s)--[^\n]*|/[*].*?[*]/|[$][$].*?[$][$]|''(?:[^''\\]+|\\.|'''')*''|"(?:[^"]+|"")*"|[\p{L}\p{N}_$]+(?:[.][\p{L}\p{N}_$]+)*|\s+|.'), lambda t: CASE WHEN list_contains(['CREATE','OR','REPLACE','TABLE','VIEW','AS','SELECT','INSERT','INTO','VALUES','FROM','JOIN','ON','GROUP','BY','ORDER','PRIMARY','KEY','FOREIGN','REFERENCES','NOT','NULL','NUMBER','VARCHAR','DATE','WHERE','AND','DROP','IF','EXISTS','PROCEDURE','RETURNS','LANGUAGE','SQL','EXECUTE','OWNER','DECLARE','BEGIN','END','RETURN'], upper(t)) THEN upper(t) ELSE t END), '') AS stmt, is_block FROM stmts
