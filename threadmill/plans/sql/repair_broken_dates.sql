-- uses: checked_lines posts
WITH broken AS (SELECT * FROM posts WHERE kind = 'submission' AND created_utc < epoch(DATE '1990-01-01'))
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, max(subreddit_id) OVER (PARTITION BY id) AS subreddit_id, title, url,
    path IS NOT NULL AS repaired
FROM (
    SELECT * FROM broken
    UNION ALL BY NAME
    SELECT * FROM checked_lines SEMI JOIN broken USING (kind, id)
    WHERE sound AND created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01')
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY path DESC NULLS LAST, line_no DESC) = 1
