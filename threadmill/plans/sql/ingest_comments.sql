-- uses: new_rows
SELECT id, author, body, created_utc, edited, link_id, parent_id, permalink, retrieved_on, score::INTEGER AS score,
    subreddit
FROM (FROM posts UNION ALL BY NAME FROM new_rows)
WHERE kind = 'comment'
