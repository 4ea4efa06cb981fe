-- Term links with a taxonomy row outside the excluded taxonomies and no post.
SELECT tr.object_id, tr.term_taxonomy_id, tt.term_id, tt.taxonomy
FROM term_relationships tr
JOIN term_taxonomy tt ON tt.term_taxonomy_id = tr.term_taxonomy_id
WHERE tt.taxonomy NOT IN ('link_category', 'term_language', 'term_translations')
  AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = tr.object_id)
