-- uses: last_copies posts
SELECT id, author, body, created_utc, edited, link_id, parent_id, permalink, retrieved_on, score::INTEGER AS score,
    subreddit
FROM (FROM posts ANTI JOIN last_copies USING (kind, id) UNION ALL BY NAME FROM last_copies)
WHERE kind = 'comment'
