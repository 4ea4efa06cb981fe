SELECT CAST(3 AS BIGINT) AS requested,
       count(*) FILTER (WHERE option_name IN ('siteurl', 'cron', 'absent_option')
                          AND autoload IS DISTINCT FROM 'no') AS changed
FROM site_options
