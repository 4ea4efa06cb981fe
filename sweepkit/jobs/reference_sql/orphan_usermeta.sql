-- User attributes whose user does not exist.
SELECT m.umeta_id, m.user_id, m.meta_key, m.meta_value
FROM usermeta m
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.ID = m.user_id)
