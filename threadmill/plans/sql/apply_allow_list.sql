-- uses: checked_lines posts
WITH stored AS (
    SELECT kind, id, community,
        community IS NOT NULL AND community NOT IN (SELECT lower(subreddit) FROM allow_list) AS deleted
    FROM posts
), added AS (
    SELECT kind, id, community
    FROM checked_lines
    ANTI JOIN stored USING (community)
    ANTI JOIN (SELECT * FROM stored WHERE NOT deleted) USING (kind, id)
    WHERE loadable
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
)
SELECT kind, community, count(deleted) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (deleted IS NULL) AS rows_added, count(*) FILTER (deleted IS NOT true) AS rows_after
FROM (FROM stored UNION ALL BY NAME FROM added)
WHERE community IS NOT NULL
GROUP BY ALL
