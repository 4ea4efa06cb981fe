SELECT 'posts' AS table_name, count(*) AS n_rows FROM posts
UNION ALL SELECT 'postmeta', count(*) FROM postmeta
UNION ALL SELECT 'comments', count(*) FROM comments
UNION ALL SELECT 'commentmeta', count(*) FROM commentmeta
UNION ALL SELECT 'term_taxonomy', count(*) FROM term_taxonomy
UNION ALL SELECT 'term_relationships', count(*) FROM term_relationships
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'usermeta', count(*) FROM usermeta
UNION ALL SELECT 'site_options', count(*) FROM site_options
UNION ALL SELECT 'scheduler_actions', count(*) FROM scheduler_actions
UNION ALL SELECT 'scheduler_logs', count(*) FROM scheduler_logs
UNION ALL SELECT 'terms', count(*) FROM terms
UNION ALL SELECT 'termmeta', count(*) FROM termmeta
