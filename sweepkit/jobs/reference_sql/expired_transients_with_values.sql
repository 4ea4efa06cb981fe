-- Expired deadline rows and the value rows they pair with, each row once.
WITH d AS (
    SELECT option_id, option_name, option_value, autoload,
           CASE WHEN starts_with(option_name, '_site_transient_timeout_')
                THEN '_site_transient_' || substr(option_name, 25)
                ELSE '_transient_' || substr(option_name, 20) END AS pair
    FROM site_options
    WHERE (starts_with(option_name, '_transient_timeout_')
           OR starts_with(option_name, '_site_transient_timeout_'))
      AND option_value IS NOT NULL
      AND coalesce(TRY_CAST(regexp_extract(option_value,
          '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) < 1751328000
)
SELECT option_id, option_name, option_value, autoload, 'deadline' AS role FROM d
UNION ALL
SELECT o.option_id, o.option_name, o.option_value, o.autoload, 'value' AS role
FROM site_options o
WHERE o.option_name IN (SELECT pair FROM d) AND o.option_id NOT IN (SELECT option_id FROM d)
