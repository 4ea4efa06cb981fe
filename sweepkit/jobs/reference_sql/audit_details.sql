-- Detail rows of the key deletion: seq 1 is its only audit row.
SELECT CAST(1 AS BIGINT) AS site_id, TIMESTAMP '2025-07-01 00:00:00' AS logged_at, CAST(1 AS BIGINT) AS seq,
       meta_key AS item, count(*) AS n
FROM (SELECT meta_key FROM postmeta UNION ALL SELECT meta_key FROM usermeta)
WHERE meta_key IN ('color', 'legacy_field', 'Größe', 'absent_key')
GROUP BY meta_key
