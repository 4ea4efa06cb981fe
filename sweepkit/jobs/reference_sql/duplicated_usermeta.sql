-- Members of groups equal in owner, key and value (NULLs equal) but the lowest id.
SELECT umeta_id, user_id, meta_key, meta_value
FROM (SELECT *, min(umeta_id) OVER (PARTITION BY user_id, meta_key, meta_value) AS survivor FROM usermeta)
WHERE umeta_id <> survivor
