-- Duplicate groups, their rows and the rows a cleanup removes, per attribute table.
WITH g AS (
    SELECT 'postmeta' AS t, count(*) AS n FROM postmeta
    GROUP BY post_id, meta_key, meta_value HAVING count(*) > 1
    UNION ALL
    SELECT 'commentmeta', count(*) FROM commentmeta
    GROUP BY comment_id, meta_key, meta_value HAVING count(*) > 1
    UNION ALL
    SELECT 'usermeta', count(*) FROM usermeta
    GROUP BY user_id, meta_key, meta_value HAVING count(*) > 1
)
SELECT t.table_name, count(g.n) AS groups, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS members,
       CAST(coalesce(sum(g.n), 0) - count(g.n) AS BIGINT) AS removable
FROM (VALUES ('postmeta'), ('commentmeta'), ('usermeta')) t(table_name)
LEFT JOIN g ON g.t = t.table_name
GROUP BY t.table_name
