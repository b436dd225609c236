-- uses: checked_lines
SELECT community, created_utc // 3600 * 3600 AS hour_start,
    count(DISTINCT id) FILTER (kind = 'submission') AS submissions,
    count(DISTINCT id) FILTER (kind = 'comment') AS comments
FROM checked_lines
WHERE loadable AND created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01')
GROUP BY ALL
