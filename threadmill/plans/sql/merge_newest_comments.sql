-- uses: checked_lines posts
SELECT id, author, body, created_utc, edited, link_id, parent_id, permalink, retrieved_on, score::INTEGER AS score,
    subreddit
FROM (FROM posts UNION ALL BY NAME FROM checked_lines WHERE loadable)
WHERE kind = 'comment'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, path NULLS FIRST, line_no) = 1
