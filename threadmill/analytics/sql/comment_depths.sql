WITH RECURSIVE placed AS (
    SELECT id, id AS top_id, 0 AS depth,
        CASE WHEN left(parent_id, 3) = 't3_' THEN 'rooted' ELSE 'orphaned' END AS status
    FROM stored_comments
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT 't1_' || id FROM stored_comments)
    UNION ALL
    SELECT child.id, top_id, depth + 1, status
    FROM placed JOIN stored_comments AS child ON child.parent_id = 't1_' || placed.id
)
SELECT id, top_id, depth, coalesce(status, 'cyclic') AS status FROM stored_comments LEFT JOIN placed USING (id)
