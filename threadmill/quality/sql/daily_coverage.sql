-- uses: checked_lines
WITH counted AS (
    SELECT kind, created_utc // 86400 AS day_no, count(DISTINCT id) AS ids
    FROM checked_lines
    WHERE sound AND created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01')
    GROUP BY ALL
), calendar AS (
    SELECT kind, unnest(generate_series(min(day_no), max(day_no))) AS day_no FROM counted GROUP BY kind
)
SELECT kind, DATE '1970-01-01' + day_no::INTEGER AS created_day, coalesce(ids, 0) AS n_records,
    CASE WHEN count(*) OVER week_before = 7 THEN quantile_disc(n_records, 0.5) OVER week_before END AS baseline,
    n_records / nullif(baseline, 0) AS ratio
FROM calendar LEFT JOIN counted USING (kind, day_no)
WINDOW week_before AS (PARTITION BY kind ORDER BY day_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
