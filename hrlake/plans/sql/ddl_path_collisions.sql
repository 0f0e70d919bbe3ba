SELECT path, count(*) AS n_objects, list_sort(list_distinct(list(qualified_name))) AS names FROM (SELECT qualified_name, object_type, path, array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(ddl, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';+$', ''), '(?s)--[^\n]*|/[*].*?[*]/|[$][$].*?[$][$]|''(?:[^''\\]+|\\.|'''')*''|"(?:[^"]+|"")*"|[\p{L}\p{N}_$]+(?:[.][\p{L}\p{N}_$]+)*|\s+|.'), lambda t: CASE WHEN list_contains(['CREATE','OR','REPLACE','TABLE','VIEW','AS','SELECT','INSERT','INTO','VALUES','FROM','JOIN','ON','GROUP','BY','ORDER','PRIMARY','KEY','FOREIGN','REFERENCES','NOT','NULL','NUMBER','VARCHAR','DATE','WHERE','AND','DROP','IF','EXISTS','PROCEDURE','RETURNS','LANGUAGE','SQL','EXECUTE','OWNER','DECLARE','BEGIN','END','RETURN'], upper(t)) THEN upper(t) ELSE t END), '') || ';' || chr(10) AS ddl FROM (SELECT *, database_name || '.' || schema_name || '."' || object_name || '"' || CASE WHEN object_type = 'PROCEDURE' THEN '()' ELSE '' END AS qualified_name,
  upper(database_name) || '/' || upper(schema_name) || '/' || CASE object_type WHEN 'BASE TABLE' THEN 'Tables' WHEN 'VIEW' THEN 'Views' ELSE 'Procedures' END || '/' || upper(object_name) || '.sql' AS path
FROM catalog_objects WHERE object_type IN ('BASE TABLE', 'VIEW', 'PROCEDURE')) WHERE schema_name NOT IN ('INFORMATION_SCHEMA', 'PUBLIC') AND ddl IS NOT NULL) GROUP BY path HAVING count(*) > 1
