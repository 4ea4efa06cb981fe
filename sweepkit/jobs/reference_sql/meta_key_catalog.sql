SELECT DISTINCT meta_key FROM (SELECT meta_key FROM postmeta UNION ALL SELECT meta_key FROM usermeta)
