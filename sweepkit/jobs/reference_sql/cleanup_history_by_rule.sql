-- Per label and mode: entries, rows, first and last stamp.
WITH p AS (
    SELECT file_name, line, try_strptime(regexp_extract(line, '^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\]', 1), '%Y-%m-%d %H:%M:%S') AS ts FROM cleanup_log WHERE regexp_matches(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (AUTO|MANUAL) \| (.*?) \| ([0-9]+) deleted(?: \| ([0-9]+) remaining)?(?: \| site:(.*))?$')
), s AS (
    SELECT file_name, ts AS logged_at, regexp_extract(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (AUTO|MANUAL) \| (.*?) \| ([0-9]+) deleted(?: \| ([0-9]+) remaining)?(?: \| site:(.*))?$', 1) AS mode,
           regexp_extract(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (AUTO|MANUAL) \| (.*?) \| ([0-9]+) deleted(?: \| ([0-9]+) remaining)?(?: \| site:(.*))?$', 2) AS label,
           CAST(regexp_extract(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (AUTO|MANUAL) \| (.*?) \| ([0-9]+) deleted(?: \| ([0-9]+) remaining)?(?: \| site:(.*))?$', 3) AS BIGINT) AS n_deleted,
           coalesce(CAST(nullif(regexp_extract(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (AUTO|MANUAL) \| (.*?) \| ([0-9]+) deleted(?: \| ([0-9]+) remaining)?(?: \| site:(.*))?$', 4), '') AS BIGINT), 0) AS n_remaining,
           CASE WHEN regexp_matches(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (?:AUTO|MANUAL) \| .*? \| [0-9]+ deleted(?: \| [0-9]+ remaining)? \| site:(.*)$') THEN regexp_extract(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\] (?:AUTO|MANUAL) \| .*? \| [0-9]+ deleted(?: \| [0-9]+ remaining)? \| site:(.*)$', 1) END AS site
    FROM p WHERE ts IS NOT NULL
)
SELECT label, mode, count(*) AS n_entries, CAST(sum(n_deleted) AS BIGINT) AS n_deleted, CAST(sum(n_remaining) AS BIGINT) AS n_remaining,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM s GROUP BY label, mode
