SELECT 'postmeta' AS table_name, meta_key, count(*) AS n_rows, count(DISTINCT post_id) AS n_owners,
       CAST(coalesce(sum(strlen(meta_value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE meta_value IS NULL) AS n_null_values
FROM postmeta GROUP BY meta_key
UNION ALL
SELECT 'commentmeta', meta_key, count(*), count(DISTINCT comment_id),
       CAST(coalesce(sum(strlen(meta_value)), 0) AS BIGINT), count(*) FILTER (WHERE meta_value IS NULL)
FROM commentmeta GROUP BY meta_key
UNION ALL
SELECT 'usermeta', meta_key, count(*), count(DISTINCT user_id),
       CAST(coalesce(sum(strlen(meta_value)), 0) AS BIGINT), count(*) FILTER (WHERE meta_value IS NULL)
FROM usermeta GROUP BY meta_key
