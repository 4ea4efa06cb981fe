SELECT 'postmeta' AS table_name, meta_key, count(*) AS n_deleted FROM postmeta
WHERE meta_key IN ('color', 'legacy_field', 'Größe', 'absent_key') GROUP BY meta_key
UNION ALL
SELECT 'usermeta', meta_key, count(*) FROM usermeta
WHERE meta_key IN ('color', 'legacy_field', 'Größe', 'absent_key') GROUP BY meta_key
