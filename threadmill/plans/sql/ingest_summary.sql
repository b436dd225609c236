-- uses: checked_lines
SELECT id, author, floor(epoch(created_utc))::BIGINT AS created_utc, subreddit FROM stored_summary
UNION ALL
SELECT id, author, created_utc, subreddit
FROM checked_lines
WHERE kind = 'submission' AND valid AND created_utc IS NOT NULL
