-- Members of groups equal in owner, key and value (NULLs equal) but the lowest id.
SELECT meta_id, post_id, meta_key, meta_value
FROM (SELECT *, min(meta_id) OVER (PARTITION BY post_id, meta_key, meta_value) AS survivor FROM postmeta)
WHERE meta_id <> survivor
