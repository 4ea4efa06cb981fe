SELECT option_id, option_name FROM site_options
WHERE option_name IN ('template', 'permalink_structure', 'absent_option')
