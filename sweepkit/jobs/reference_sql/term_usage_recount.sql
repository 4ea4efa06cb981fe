-- Every term with its stored count and the number of its links that are not orphans.
WITH orphans AS (
    SELECT r.object_id, r.term_taxonomy_id
    FROM term_relationships r
    WHERE r.term_taxonomy_id IN (
            SELECT term_taxonomy_id FROM term_taxonomy
            WHERE taxonomy NOT IN ('link_category', 'term_language', 'term_translations'))
      AND r.object_id NOT IN (SELECT "ID" FROM posts WHERE "ID" IS NOT NULL)
), used AS (
    SELECT term_taxonomy_id, count(*) AS n
    FROM term_relationships r
    WHERE NOT EXISTS (SELECT 1 FROM orphans o
                      WHERE o.object_id = r.object_id AND o.term_taxonomy_id = r.term_taxonomy_id)
    GROUP BY term_taxonomy_id
)
SELECT t.term_taxonomy_id, t.term_id, t.taxonomy, t."count" AS count_before, coalesce(u.n, 0) AS count_after
FROM term_taxonomy t LEFT JOIN used u ON u.term_taxonomy_id = t.term_taxonomy_id
