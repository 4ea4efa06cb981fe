-- Lines stamped before the 90-day cutoff (local time).
SELECT file_name, line FROM cleanup_log
WHERE try_strptime(regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\]', 1), '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2025-04-02 00:00:00'
