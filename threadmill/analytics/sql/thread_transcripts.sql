WITH RECURSIVE ranked AS (
    SELECT c.id, p.id AS parent,
        row_number() OVER (PARTITION BY c.link_id, p.id ORDER BY c.score DESC NULLS LAST, c.id) AS place
    FROM stored_comments AS c
    LEFT JOIN stored_comments AS p ON c.link_id = p.link_id AND c.parent_id = 't1_' || p.id
    WHERE c.link_id IS NOT NULL
), routes AS (
    SELECT id, [place] AS route FROM ranked WHERE parent IS NULL
    UNION ALL
    SELECT ranked.id, list_append(route, place) FROM routes JOIN ranked ON ranked.parent = routes.id
)
SELECT link_id, row_number() OVER (PARTITION BY link_id ORDER BY route) AS position, len(route)::INTEGER AS depth,
    'comment' AS kind, id, author, NULL AS title, body AS text
FROM stored_comments JOIN routes USING (id)
UNION ALL
SELECT 't3_' || id, 0, 0, 'submission', id, author, title, selftext FROM stored_submissions
