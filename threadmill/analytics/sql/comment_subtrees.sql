WITH RECURSIVE placed AS (
    SELECT id, score, [id] AS chain
    FROM stored_comments
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT 't1_' || id FROM stored_comments)
    UNION ALL
    SELECT child.id, child.score, [child.id] || chain
    FROM placed JOIN stored_comments AS child ON child.parent_id = 't1_' || placed.id
)
SELECT ancestor AS id, count(*) FILTER (steps = 1) AS children, count(*) - 1 AS descendants,
    max(steps)::INTEGER AS height, coalesce(sum(score), 0)::BIGINT AS subtree_score
FROM (SELECT score, unnest(chain) AS ancestor, unnest(range(len(chain))) AS steps FROM placed)
GROUP BY ancestor
