-- Scheduler log rows whose job does not exist.
SELECT l.log_id, l.action_id, l.message, l.log_date_gmt
FROM scheduler_logs l
WHERE NOT EXISTS (SELECT 1 FROM scheduler_actions a WHERE a.action_id = l.action_id)
