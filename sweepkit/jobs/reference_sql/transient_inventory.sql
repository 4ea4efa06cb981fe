-- One line per cache name with its value and deadline.
WITH c AS (
    SELECT CASE WHEN starts_with(option_name, '_site_transient_') THEN 'site' ELSE 'local' END AS scope,
           CASE WHEN starts_with(option_name, '_site_transient_timeout_') THEN substr(option_name, 25)
                WHEN starts_with(option_name, '_transient_timeout_') THEN substr(option_name, 20)
                WHEN starts_with(option_name, '_site_transient_') THEN substr(option_name, 17)
                ELSE substr(option_name, 12) END AS name,
           starts_with(option_name, '_site_transient_timeout_')
             OR starts_with(option_name, '_transient_timeout_') AS is_deadline,
           CASE WHEN option_value IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(option_value,
                     '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0)
           END AS parsed,
           strlen(option_value) AS bytes
    FROM site_options
    WHERE starts_with(option_name, '_transient_') OR starts_with(option_name, '_site_transient_')
)
SELECT scope, name, bool_or(NOT is_deadline) AS has_value, bool_or(is_deadline) AS has_deadline,
       max(parsed) FILTER (WHERE is_deadline) AS deadline,
       coalesce(max(parsed) FILTER (WHERE is_deadline) < 1751328000, false) AS expired,
       CAST(max(bytes) FILTER (WHERE NOT is_deadline) AS BIGINT) AS value_bytes
FROM c GROUP BY scope, name
