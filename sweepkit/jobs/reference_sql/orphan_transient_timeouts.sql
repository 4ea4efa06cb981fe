-- Deadline rows without the value row their name pairs with.
SELECT o.option_id, o.option_name, o.option_value, o.autoload
FROM site_options o
WHERE (starts_with(o.option_name, '_transient_timeout_')
       AND NOT EXISTS (SELECT 1 FROM site_options v
                       WHERE v.option_name = '_transient_' || substr(o.option_name, 20)))
   OR (starts_with(o.option_name, '_site_transient_timeout_')
       AND NOT EXISTS (SELECT 1 FROM site_options v
                       WHERE v.option_name = '_site_transient_' || substr(o.option_name, 25)))
