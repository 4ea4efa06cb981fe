-- The audit rows of one weekly run: one per rule, then the total.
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
, entries AS (SELECT 1 AS seq, 'orphan_postmeta' AS rule, 'Post attributes: orphans' AS label, (SELECT count(*) FROM pm_orphan) AS n_deleted
UNION ALL SELECT 2 AS seq, 'duplicated_postmeta' AS rule, 'Post attributes: duplicates' AS label, (SELECT count(*) FROM pm_dup) AS n_deleted
UNION ALL SELECT 3 AS seq, 'oembed_postmeta' AS rule, 'Post attributes: embed caches' AS label, (SELECT count(*) FROM pm_oembed) AS n_deleted
UNION ALL SELECT 4 AS seq, 'orphan_commentmeta' AS rule, 'Comment attributes: orphans' AS label, (SELECT count(*) FROM cm_orphan) AS n_deleted
UNION ALL SELECT 5 AS seq, 'duplicated_commentmeta' AS rule, 'Comment attributes: duplicates' AS label, (SELECT count(*) FROM cm_dup) AS n_deleted
UNION ALL SELECT 6 AS seq, 'orphan_termmeta' AS rule, 'Term attributes: orphans' AS label, (SELECT count(*) FROM tm_orphan) AS n_deleted
UNION ALL SELECT 7 AS seq, 'duplicated_termmeta' AS rule, 'Term attributes: duplicates' AS label, (SELECT count(*) FROM tm_dup) AS n_deleted
UNION ALL SELECT 8 AS seq, 'orphan_term_relationships' AS rule, 'Term links: orphans' AS label, (SELECT count(*) FROM tr_orphan) AS n_deleted
UNION ALL SELECT 9 AS seq, 'orphan_usermeta' AS rule, 'User attributes: orphans' AS label, (SELECT count(*) FROM um_orphan) AS n_deleted
UNION ALL SELECT 10 AS seq, 'duplicated_usermeta' AS rule, 'User attributes: duplicates' AS label, (SELECT count(*) FROM um_dup) AS n_deleted
UNION ALL SELECT 11 AS seq, 'orphaned_variations' AS rule, 'Product variations: orphans' AS label, (SELECT count(*) FROM pv) AS n_deleted
UNION ALL SELECT 12, 'database_weekly', 'Weekly database pass', (SELECT count(*) FROM pm_orphan) + (SELECT count(*) FROM pm_dup) + (SELECT count(*) FROM pm_oembed) + (SELECT count(*) FROM cm_orphan) + (SELECT count(*) FROM cm_dup) + (SELECT count(*) FROM tm_orphan) + (SELECT count(*) FROM tm_dup) + (SELECT count(*) FROM tr_orphan) + (SELECT count(*) FROM um_orphan) + (SELECT count(*) FROM um_dup) + (SELECT count(*) FROM pv))
SELECT CAST(1 AS BIGINT) AS site_id, TIMESTAMP '2025-07-01 00:00:00' AS logged_at, CAST(seq AS BIGINT) AS seq, 'AUTO' AS mode, rule, label,
       CAST(n_deleted AS BIGINT) AS n_deleted, CAST(0 AS BIGINT) AS n_remaining, DATE '2025-07-01' AS log_date
FROM entries
