-- uses: posts
SELECT community, created_month, count(*) FILTER (kind = 'submission') AS submissions,
    count(*) FILTER (kind = 'comment') AS comments, count(DISTINCT author) FILTER (named) AS authors,
    count(*) FILTER (was_edited) AS edited_rows,
    count(*) FILTER (coalesce(selftext, body) IN ('[deleted]', '[removed]')) AS removed_rows,
    avg(score) FILTER (kind = 'comment') AS mean_comment_score
FROM posts
WHERE community IS NOT NULL AND dated_at IS NOT NULL
GROUP BY ALL
