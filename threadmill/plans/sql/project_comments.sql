-- uses: checked_lines
SELECT id, author, body, created_utc, edited, link_id, parent_id, permalink, retrieved_on, score::INTEGER AS score,
    subreddit, path, line_no
FROM checked_lines
WHERE sound AND kind = 'comment'
