-- uses: last_copies posts
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url
FROM (
    SELECT * FROM posts ANTI JOIN last_copies USING (kind, id)
    UNION ALL BY NAME
    SELECT last_copies.* REPLACE (posts.subreddit_id AS subreddit_id) FROM last_copies LEFT JOIN posts USING (kind, id)
)
WHERE kind = 'submission'
