-- Rows the monthly pass removes, cascades or re-parents.
WITH RECURSIVE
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
, removed AS (SELECT comment_ID AS id, comment_parent AS parent FROM comments WHERE comment_approved = 'trash'),
walk(cid, cur, depth) AS (
    SELECT c.comment_ID, c.comment_parent, 0 FROM comments c
    WHERE c.comment_approved <> 'trash' AND c.comment_parent IN (SELECT id FROM removed)
    UNION ALL
    SELECT w.cid, r.parent, w.depth + 1 FROM walk w JOIN removed r ON r.id = w.cur WHERE w.depth < 100000)
SELECT 'comments' AS table_name, comment_ID AS row_id, 1 AS step, 'remove' AS action, CAST(NULL AS BIGINT) AS new_parent FROM trash
UNION ALL SELECT 'commentmeta', meta_id, 1, 'cascade', NULL FROM casc
UNION ALL SELECT 'site_options', option_id, 2, 'remove', NULL FROM expd
UNION ALL SELECT 'site_options', option_id, 3, 'remove', NULL FROM unp
UNION ALL SELECT 'comments', cid, 1, 'reparent', cur FROM walk WHERE cur NOT IN (SELECT id FROM removed)
