-- uses: new_rows
SELECT id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url
FROM (FROM posts UNION ALL BY NAME FROM new_rows)
WHERE kind = 'submission'
