-- Old finished jobs, then log rows whose job is gone after that.
WITH
old AS (SELECT action_id FROM scheduler_actions
        WHERE status IN ('complete', 'failed', 'canceled') AND scheduled_date_gmt < TIMESTAMP '2025-06-24 00:00:00'),
left_a AS (SELECT action_id FROM scheduler_actions WHERE action_id NOT IN (SELECT action_id FROM old)),
orph AS (SELECT log_id FROM scheduler_logs l WHERE NOT EXISTS (SELECT 1 FROM left_a a WHERE a.action_id = l.action_id))
SELECT 1 AS step, 'action_scheduler_old' AS rule, 'scheduler_actions' AS table_name,
       (SELECT count(*) FROM old) AS n_deleted, (SELECT count(*) FROM left_a) AS n_remaining
UNION ALL SELECT 2, 'orphan_action_logs', 'scheduler_logs', (SELECT count(*) FROM orph),
       (SELECT count(*) FROM scheduler_logs) - (SELECT count(*) FROM orph)
