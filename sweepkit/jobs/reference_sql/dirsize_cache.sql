SELECT option_id, option_name, option_value, autoload FROM site_options
WHERE contains(option_name, 'dirsize_cache')
