-- uses: checked_lines
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url
FROM checked_lines
WHERE loadable AND kind = 'submission'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, path DESC, line_no DESC) = 1
