-- Keys matching the LIKE pattern whose underscores match any character.
SELECT meta_id, post_id, meta_key, meta_value FROM postmeta WHERE meta_key LIKE '%_oembed_%'
