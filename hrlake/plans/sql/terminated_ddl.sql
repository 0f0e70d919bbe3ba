SELECT database_name, schema_name, object_name, object_type, regexp_replace(regexp_replace(ddl, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';+$', '') || ';' || chr(10) AS ddl FROM catalog_objects WHERE ddl IS NOT NULL
