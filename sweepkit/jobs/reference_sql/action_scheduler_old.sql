-- Finished jobs scheduled before as_of minus 7 days.
SELECT action_id, hook, status, scheduled_date_gmt, args, attempts
FROM scheduler_actions
WHERE status IN ('complete', 'failed', 'canceled')
  AND scheduled_date_gmt < TIMESTAMP '2025-06-24 00:00:00'
