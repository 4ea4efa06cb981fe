-- Every row the weekly pass removes, with the first rule claiming it.
WITH
pm_orphan AS (SELECT meta_id FROM postmeta m WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = m.post_id)),
pm1 AS (SELECT * FROM postmeta WHERE meta_id NOT IN (SELECT meta_id FROM pm_orphan)),
pm_dup AS (SELECT meta_id FROM (SELECT meta_id, min(meta_id) OVER (PARTITION BY post_id, meta_key, meta_value) AS s FROM pm1) WHERE meta_id <> s),
pm2 AS (SELECT * FROM pm1 WHERE meta_id NOT IN (SELECT meta_id FROM pm_dup)),
pm_oembed AS (SELECT meta_id FROM pm2 WHERE meta_key LIKE '%_oembed_%'),
cm_orphan AS (SELECT meta_id FROM commentmeta m WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.comment_ID = m.comment_id)),
cm1 AS (SELECT * FROM commentmeta WHERE meta_id NOT IN (SELECT meta_id FROM cm_orphan)),
cm_dup AS (SELECT meta_id FROM (SELECT meta_id, min(meta_id) OVER (PARTITION BY comment_id, meta_key, meta_value) AS s FROM cm1) WHERE meta_id <> s),
tm_orphan AS (SELECT meta_id FROM termmeta m WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.term_id = m.term_id)),
tm1 AS (SELECT * FROM termmeta WHERE meta_id NOT IN (SELECT meta_id FROM tm_orphan)),
tm_dup AS (SELECT meta_id FROM (SELECT meta_id, min(meta_id) OVER (PARTITION BY term_id, meta_key, meta_value) AS s FROM tm1) WHERE meta_id <> s),
tr_orphan AS (SELECT tr.object_id, tr.term_taxonomy_id FROM term_relationships tr
              JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id
              WHERE tt.taxonomy NOT IN ('link_category', 'term_language', 'term_translations')
                AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = tr.object_id)),
um_orphan AS (SELECT umeta_id FROM usermeta m WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.ID = m.user_id)),
um1 AS (SELECT * FROM usermeta WHERE umeta_id NOT IN (SELECT umeta_id FROM um_orphan)),
um_dup AS (SELECT umeta_id FROM (SELECT umeta_id, min(umeta_id) OVER (PARTITION BY user_id, meta_key, meta_value) AS s FROM um1) WHERE umeta_id <> s),
pv AS (SELECT ID FROM posts v WHERE v.post_type = 'product_variation'
       AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = v.post_parent))
SELECT 'postmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'orphan_postmeta' AS rule, 1 AS step FROM pm_orphan
UNION ALL SELECT 'postmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'duplicated_postmeta' AS rule, 2 AS step FROM pm_dup
UNION ALL SELECT 'postmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'oembed_postmeta' AS rule, 3 AS step FROM pm_oembed
UNION ALL SELECT 'commentmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'orphan_commentmeta' AS rule, 4 AS step FROM cm_orphan
UNION ALL SELECT 'commentmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'duplicated_commentmeta' AS rule, 5 AS step FROM cm_dup
UNION ALL SELECT 'termmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'orphan_termmeta' AS rule, 6 AS step FROM tm_orphan
UNION ALL SELECT 'termmeta' AS table_name, CAST(meta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'duplicated_termmeta' AS rule, 7 AS step FROM tm_dup
UNION ALL SELECT 'term_relationships' AS table_name, CAST(object_id AS BIGINT) AS row_id, CAST(term_taxonomy_id AS BIGINT) AS row_id2, 'orphan_term_relationships' AS rule, 8 AS step FROM tr_orphan
UNION ALL SELECT 'usermeta' AS table_name, CAST(umeta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'orphan_usermeta' AS rule, 9 AS step FROM um_orphan
UNION ALL SELECT 'usermeta' AS table_name, CAST(umeta_id AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'duplicated_usermeta' AS rule, 10 AS step FROM um_dup
UNION ALL SELECT 'posts' AS table_name, CAST(ID AS BIGINT) AS row_id, CAST(NULL AS BIGINT) AS row_id2, 'orphaned_variations' AS rule, 11 AS step FROM pv
