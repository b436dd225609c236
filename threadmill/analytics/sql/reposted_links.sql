-- uses: posts
SELECT id, url, community, first_value(id) OVER uses AS original_id,
    first_value(community) OVER uses AS original_community, dated_at - first_value(dated_at) OVER uses AS delay_seconds
FROM posts
WHERE NOT is_self AND url != '' AND dated_at IS NOT NULL
WINDOW uses AS (PARTITION BY url ORDER BY dated_at, id)
QUALIFY id != original_id
