-- uses: posts
WITH paused AS (
    SELECT *, dated_at - lag(dated_at) OVER (PARTITION BY author ORDER BY dated_at) AS pause
    FROM posts
    WHERE kind = 'comment' AND named AND dated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY author ORDER BY dated_at) AS session_no FROM paused
)
SELECT author, min(dated_at) AS session_start, max(dated_at) AS session_end, count(*) AS n_comments,
    count(DISTINCT link_id) AS n_threads
FROM numbered
GROUP BY author, session_no
