-- Rows each cleanup rule would touch, on the untouched tables.
WITH dl AS (
    SELECT option_name,
           CASE WHEN option_value IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(option_value,
                     '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0)
           END AS deadline
    FROM site_options
    WHERE starts_with(option_name, '_transient_timeout_') OR starts_with(option_name, '_site_transient_timeout_')
)
SELECT 'action_scheduler_old' AS metric, count(*) AS value FROM scheduler_actions
 WHERE status IN ('complete', 'failed', 'canceled') AND scheduled_date_gmt < TIMESTAMP '2025-06-24 00:00:00'
UNION ALL SELECT 'orphan_postmeta', count(*) FROM postmeta m
 WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = m.post_id)
UNION ALL SELECT 'duplicated_postmeta', coalesce(sum(n), 0) FROM
 (SELECT count(*) AS n FROM postmeta GROUP BY post_id, meta_key, meta_value HAVING count(*) > 1)
UNION ALL SELECT 'oembed_postmeta', count(*) FROM postmeta WHERE meta_key LIKE '%_oembed_%'
UNION ALL SELECT 'orphan_commentmeta', count(*) FROM commentmeta m
 WHERE NOT EXISTS (SELECT 1 FROM comments c WHERE c.comment_ID = m.comment_id)
UNION ALL SELECT 'duplicated_commentmeta', coalesce(sum(n), 0) FROM
 (SELECT count(*) AS n FROM commentmeta GROUP BY comment_id, meta_key, meta_value HAVING count(*) > 1)
UNION ALL SELECT 'trashed_comments', count(*) FROM comments WHERE comment_approved = 'trash'
UNION ALL SELECT 'orphan_term_relationships', count(*) FROM term_relationships tr
 JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id
 WHERE tt.taxonomy NOT IN ('link_category', 'term_language', 'term_translations')
   AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = tr.object_id)
UNION ALL SELECT 'orphan_usermeta', count(*) FROM usermeta m
 WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.ID = m.user_id)
UNION ALL SELECT 'duplicated_usermeta', coalesce(sum(n), 0) FROM
 (SELECT count(*) AS n FROM usermeta GROUP BY user_id, meta_key, meta_value HAVING count(*) > 1)
UNION ALL SELECT 'expired_transients', count(*) FROM dl WHERE deadline < 1751328000
UNION ALL SELECT 'orphan_transient_timeouts', count(*) FROM site_options o
 WHERE (starts_with(o.option_name, '_transient_timeout_')
        AND NOT EXISTS (SELECT 1 FROM site_options v WHERE v.option_name = '_transient_' || substr(o.option_name, 20)))
    OR (starts_with(o.option_name, '_site_transient_timeout_')
        AND NOT EXISTS (SELECT 1 FROM site_options v WHERE v.option_name = '_site_transient_' || substr(o.option_name, 25)))
UNION ALL SELECT 'dirsize_cache', count(*) FROM site_options WHERE contains(option_name, 'dirsize_cache')
UNION ALL SELECT 'orphaned_variations', count(*) FROM posts v
 WHERE v.post_type = 'product_variation' AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = v.post_parent)
UNION ALL SELECT 'revisions', count(*) FROM posts WHERE post_type = 'revision'
