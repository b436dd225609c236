-- uses: posts
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url
FROM posts
WHERE kind = 'submission' AND created_utc < epoch(DATE '1990-01-01')
