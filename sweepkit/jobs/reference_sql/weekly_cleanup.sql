-- Rows each weekly rule removes, each rule on the rows the ones before it left.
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
SELECT 1 AS step, 'orphan_postmeta' AS rule, 'postmeta' AS table_name, (SELECT count(*) FROM pm_orphan) AS n_deleted
UNION ALL SELECT 2 AS step, 'duplicated_postmeta' AS rule, 'postmeta' AS table_name, (SELECT count(*) FROM pm_dup) AS n_deleted
UNION ALL SELECT 3 AS step, 'oembed_postmeta' AS rule, 'postmeta' AS table_name, (SELECT count(*) FROM pm_oembed) AS n_deleted
UNION ALL SELECT 4 AS step, 'orphan_commentmeta' AS rule, 'commentmeta' AS table_name, (SELECT count(*) FROM cm_orphan) AS n_deleted
UNION ALL SELECT 5 AS step, 'duplicated_commentmeta' AS rule, 'commentmeta' AS table_name, (SELECT count(*) FROM cm_dup) AS n_deleted
UNION ALL SELECT 6 AS step, 'orphan_termmeta' AS rule, 'termmeta' AS table_name, (SELECT count(*) FROM tm_orphan) AS n_deleted
UNION ALL SELECT 7 AS step, 'duplicated_termmeta' AS rule, 'termmeta' AS table_name, (SELECT count(*) FROM tm_dup) AS n_deleted
UNION ALL SELECT 8 AS step, 'orphan_term_relationships' AS rule, 'term_relationships' AS table_name, (SELECT count(*) FROM tr_orphan) AS n_deleted
UNION ALL SELECT 9 AS step, 'orphan_usermeta' AS rule, 'usermeta' AS table_name, (SELECT count(*) FROM um_orphan) AS n_deleted
UNION ALL SELECT 10 AS step, 'duplicated_usermeta' AS rule, 'usermeta' AS table_name, (SELECT count(*) FROM um_dup) AS n_deleted
UNION ALL SELECT 11 AS step, 'orphaned_variations' AS rule, 'posts' AS table_name, (SELECT count(*) FROM pv) AS n_deleted
