-- Deadline rows whose leniently read deadline is before 1751328000.
SELECT * FROM (
    SELECT option_id, option_name, option_value, autoload,
           CASE WHEN option_value IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(regexp_extract(option_value,
                     '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0)
           END AS deadline
    FROM site_options
    WHERE starts_with(option_name, '_transient_timeout_')
       OR starts_with(option_name, '_site_transient_timeout_')
) WHERE deadline < 1751328000
