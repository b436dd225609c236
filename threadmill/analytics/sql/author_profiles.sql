-- uses: posts
SELECT author, count(*) FILTER (kind = 'submission') AS submissions, count(*) FILTER (kind = 'comment') AS comments,
    avg(score) AS mean_score, count(DISTINCT community) AS communities,
    first(community ORDER BY posts_there DESC, community) AS top_community,
    min(dated_at) AS first_created, max(dated_at) AS last_created, count(DISTINCT created_day) AS active_days
FROM (SELECT *, count(community) OVER (PARTITION BY author, community) AS posts_there FROM posts WHERE named)
GROUP BY author
