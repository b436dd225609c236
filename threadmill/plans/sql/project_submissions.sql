-- uses: checked_lines
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url, path, line_no
FROM checked_lines
WHERE sound AND kind = 'submission'
