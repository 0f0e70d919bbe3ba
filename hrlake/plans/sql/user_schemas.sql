SELECT database_name, schema_name, count(*) AS n_objects FROM catalog_objects
WHERE schema_name NOT IN ('INFORMATION_SCHEMA', 'PUBLIC') GROUP BY database_name, schema_name
