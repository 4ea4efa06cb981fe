-- Autoloaded options: count, bytes, rounded KB, label and status.
WITH a AS (
    SELECT count(*) AS n_options, CAST(coalesce(sum(strlen(option_value)), 0) AS BIGINT) AS size_bytes
    FROM site_options WHERE autoload IN ('yes', 'on', '1', 'true', 'auto', 'auto-on', 'auto-update')
), k AS (SELECT *, round(size_bytes / 1024.0, 1) AS size_kb FROM a)
SELECT n_options, size_bytes, size_kb,
       CASE WHEN size_kb >= 1024
            THEN regexp_replace(printf('%.2f', round(size_kb / 1024.0, 2)), '\.?0+$', '') || ' MB'
            ELSE regexp_replace(printf('%.1f', size_kb), '\.?0+$', '') || ' KB' END AS size_label,
       CASE WHEN size_kb < 300 THEN 'Normal' WHEN size_kb < 800 THEN 'Monitor' ELSE 'Overloaded' END AS status
FROM k
