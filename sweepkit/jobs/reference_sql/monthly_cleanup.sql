-- The monthly steps: trash with cascade, expired deadlines, then unpaired deadlines.
WITH
trash AS (SELECT comment_ID FROM comments WHERE comment_approved = 'trash'),
casc AS (SELECT meta_id FROM commentmeta WHERE comment_id IN (SELECT comment_ID FROM trash)),
expd AS (SELECT option_id FROM site_options
         WHERE (starts_with(option_name, '_transient_timeout_') OR starts_with(option_name, '_site_transient_timeout_'))
           AND CASE WHEN option_value IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(option_value,
                     '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) END < 1751328000),
opt2 AS (SELECT * FROM site_options WHERE option_id NOT IN (SELECT option_id FROM expd)),
unp AS (SELECT o.option_id FROM opt2 o
        WHERE (starts_with(o.option_name, '_transient_timeout_')
               AND NOT EXISTS (SELECT 1 FROM opt2 v WHERE v.option_name = '_transient_' || substr(o.option_name, 20)))
           OR (starts_with(o.option_name, '_site_transient_timeout_')
               AND NOT EXISTS (SELECT 1 FROM opt2 v WHERE v.option_name = '_site_transient_' || substr(o.option_name, 25))))
SELECT 1 AS step, 'trashed_comments' AS rule, 'comments' AS table_name, (SELECT count(*) FROM trash) AS n_deleted, (SELECT count(*) FROM casc) AS n_cascaded
UNION ALL SELECT 2, 'expired_transients', 'site_options', (SELECT count(*) FROM expd), 0
UNION ALL SELECT 3, 'orphan_transient_timeouts', 'site_options', (SELECT count(*) FROM unp), 0
