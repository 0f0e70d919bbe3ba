SELECT database_name, schema_name, object_name, object_type, array_to_string(list_transform(regexp_extract_all(ddl, '(?s)--[^\n]*|/[*].*?[*]/|[$][$].*?[$][$]|''(?:[^''\\]+|\\.|'''')*''|"(?:[^"]+|"")*"|[\p{L}\p{N}_$]+(?:[.][\p{L}\p{N}_$]+)*|\s+|.'), lambda t: CASE WHEN list_contains(['CREATE','OR','REPLACE','TABLE','VIEW','AS','SELECT','INSERT','INTO','VALUES','FROM','JOIN','ON','GROUP','BY','ORDER','PRIMARY','KEY','FOREIGN','REFERENCES','NOT','NULL','NUMBER','VARCHAR','DATE','WHERE','AND','DROP','IF','EXISTS','PROCEDURE','RETURNS','LANGUAGE','SQL','EXECUTE','OWNER','DECLARE','BEGIN','END','RETURN'], upper(t)) THEN upper(t) ELSE t END), '') AS ddl FROM catalog_objects WHERE ddl IS NOT NULL
