-- uses: checked_lines
SELECT id, author, created_utc, subreddit, path, line_no
FROM checked_lines
WHERE kind = 'submission' AND valid AND created_utc IS NOT NULL
