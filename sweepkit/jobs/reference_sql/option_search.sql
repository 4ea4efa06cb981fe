-- First 500 option names containing 'dirsize' (any case), with the full option count.
SELECT option_name, (SELECT count(*) FROM site_options) AS total
FROM site_options
WHERE contains(lower(option_name), 'dirsize')
ORDER BY option_name
LIMIT 500
