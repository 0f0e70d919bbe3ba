SELECT database_name, schema_name, object_name,
  'DROP TABLE IF EXISTS "' || schema_name || '"."' || object_name || '";' AS stmt
FROM catalog_objects WHERE database_name = 'HRDB' AND schema_name = 'STAFF' AND object_type = 'BASE TABLE'
