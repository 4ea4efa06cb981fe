SELECT meta_key, count(*) AS n_deleted
FROM (SELECT meta_key FROM postmeta UNION ALL SELECT meta_key FROM usermeta)
WHERE meta_key IN ('color', 'legacy_field', 'Größe', 'absent_key')
GROUP BY meta_key
