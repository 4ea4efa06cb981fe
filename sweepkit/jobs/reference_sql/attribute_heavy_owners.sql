SELECT g.post_id, g.n_rows, g.value_bytes, g.n_keys,
       EXISTS (SELECT 1 FROM posts p WHERE p.ID = g.post_id) AS post_exists
FROM (SELECT post_id, count(*) AS n_rows, CAST(coalesce(sum(strlen(meta_value)), 0) AS BIGINT) AS value_bytes,
             count(DISTINCT meta_key) AS n_keys
      FROM postmeta WHERE post_id IS NOT NULL GROUP BY post_id) g
ORDER BY g.n_rows DESC, g.post_id
LIMIT 10
