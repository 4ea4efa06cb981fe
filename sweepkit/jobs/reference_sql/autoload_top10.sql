-- The ten largest autoloaded options, ties by name, with a size label.
SELECT option_name, size_bytes,
       CASE WHEN round(size_bytes / 1024.0, 1) >= 1
            THEN regexp_replace(printf('%.1f', round(size_bytes / 1024.0, 1)), '\.?0+$', '') || ' KB'
            ELSE CAST(size_bytes AS VARCHAR) || ' B' END AS size_label
FROM (SELECT option_name, CAST(strlen(option_value) AS BIGINT) AS size_bytes FROM site_options
      WHERE autoload IN ('yes', 'on', '1', 'true', 'auto', 'auto-on', 'auto-update'))
ORDER BY size_bytes DESC, option_name
LIMIT 10
