-- uses: posts
WITH visits AS (
    SELECT DISTINCT community, author, created_month,
        min(created_month) OVER (PARTITION BY community, author) AS cohort_month
    FROM posts
    WHERE named AND community IS NOT NULL AND dated_at IS NOT NULL
), cohorts AS (
    SELECT community, cohort_month, count(DISTINCT author) AS cohort_size FROM visits GROUP BY ALL
)
SELECT community, cohort_month, date_diff('month', cohort_month, created_month)::INTEGER AS months_since,
    count(*) AS active_authors, cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (community, cohort_month)
GROUP BY community, cohort_month, months_since, cohort_size
