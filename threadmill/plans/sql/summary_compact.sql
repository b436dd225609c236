SELECT id, author, created_utc, subreddit, count(*) AS copies,
    id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS conflicting
FROM (SELECT * REPLACE (floor(epoch(created_utc))::BIGINT AS created_utc) FROM stored_summary)
GROUP BY id, author, created_utc, subreddit
