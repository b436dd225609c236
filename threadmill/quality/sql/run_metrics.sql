-- uses: new_rows
WITH fates AS (
    SELECT path, kind,
        CASE
            WHEN rejected THEN 'rejected'
            WHEN NOT listed THEN 'filtered_out'
            WHEN (kind, id) IN (SELECT (kind, id) FROM posts) THEN 'already_stored'
            WHEN (path, line_no) IN (SELECT (path, line_no) FROM new_rows) THEN 'inserted'
            ELSE 'repeated'
        END AS fate
    FROM checked_lines
)
SELECT path, kind, count(*) AS processed, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'filtered_out') AS filtered_out,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'inserted') AS inserted
FROM fates
GROUP BY ALL
