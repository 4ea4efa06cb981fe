-- Variations whose parent is no post of any type.
SELECT v.*
FROM posts v
WHERE v.post_type = 'product_variation'
  AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.ID = v.post_parent)
