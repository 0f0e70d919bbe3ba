SELECT database_name, schema_name, object_name, object_type FROM catalog_objects
WHERE schema_name = 'STAFF' AND object_type = 'BASE TABLE'
