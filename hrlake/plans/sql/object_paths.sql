SELECT database_name, schema_name, object_name, object_type, qualified_name, path FROM (SELECT *, database_name || '.' || schema_name || '."' || object_name || '"' || CASE WHEN object_type = 'PROCEDURE' THEN '()' ELSE '' END AS qualified_name,
  upper(database_name) || '/' || upper(schema_name) || '/' || CASE object_type WHEN 'BASE TABLE' THEN 'Tables' WHEN 'VIEW' THEN 'Views' ELSE 'Procedures' END || '/' || upper(object_name) || '.sql' AS path
FROM catalog_objects WHERE object_type IN ('BASE TABLE', 'VIEW', 'PROCEDURE'))
