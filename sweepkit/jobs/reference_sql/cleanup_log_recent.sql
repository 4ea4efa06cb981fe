-- The 20 latest stamped lines of the current log.
SELECT CAST(row_number() OVER (ORDER BY ts DESC, line DESC) AS INTEGER) AS rank, line
FROM (SELECT line, try_strptime(regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\]', 1), '%Y-%m-%d %H:%M:%S') AS ts FROM cleanup_log WHERE file_name = 'cleanup-log.txt' AND line <> '')
WHERE ts IS NOT NULL
ORDER BY rank
LIMIT 20
