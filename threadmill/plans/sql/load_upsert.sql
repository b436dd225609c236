-- uses: last_copies posts
SELECT kind, id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url, body, link_id, parent_id
FROM (
    SELECT * FROM posts ANTI JOIN last_copies USING (kind, id)
    UNION ALL BY NAME
    SELECT last_copies.* REPLACE (
        CASE WHEN full_id IS NOT NULL THEN posts.subreddit_id WHEN kind = 'submission' THEN doc ->> 'subreddit_id' END
        AS subreddit_id
    )
    FROM last_copies LEFT JOIN posts USING (kind, id)
)
