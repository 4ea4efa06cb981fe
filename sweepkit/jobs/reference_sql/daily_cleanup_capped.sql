-- The daily pass with at most 500 rows per step, lowest ids first.
WITH
old AS (SELECT action_id FROM scheduler_actions
        WHERE status IN ('complete', 'failed', 'canceled') AND scheduled_date_gmt < TIMESTAMP '2025-06-24 00:00:00'),
took AS (SELECT action_id FROM old ORDER BY action_id LIMIT 500),
left_a AS (SELECT action_id FROM scheduler_actions WHERE action_id NOT IN (SELECT action_id FROM took)),
orph AS (SELECT log_id FROM scheduler_logs l WHERE NOT EXISTS (SELECT 1 FROM left_a a WHERE a.action_id = l.action_id)),
took2 AS (SELECT log_id FROM orph ORDER BY log_id LIMIT 500)
SELECT 1 AS step, 'action_scheduler_old' AS rule, 'scheduler_actions' AS table_name,
       (SELECT count(*) FROM took) AS n_deleted, (SELECT count(*) FROM old) - (SELECT count(*) FROM took) AS n_left
UNION ALL SELECT 2, 'orphan_action_logs', 'scheduler_logs', (SELECT count(*) FROM took2),
       (SELECT count(*) FROM orph) - (SELECT count(*) FROM took2)
