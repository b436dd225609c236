-- uses: posts
SELECT kind, coalesce(strftime(created_day, '%Y-%m'), 'undated') AS created_month, count(*) AS n_rows,
    count(DISTINCT community) AS communities, min(id) AS first_id, max(id) AS last_id
FROM posts
GROUP BY ALL
