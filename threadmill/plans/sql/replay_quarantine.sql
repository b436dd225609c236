-- uses: new_rows
WITH replayed AS (
    SELECT path, line_no, kind, id, listed,
        (path, line_no) IN (SELECT (path, line_no) FROM format_violations WHERE reason != 'unknown_field')
        OR listed AND created_utc + edited + retrieved_on IS NULL
        OR listed AND kind = 'comment' AND try_cast(score AS INTEGER) IS NULL AS still_rejected
    FROM checked_lines
    WHERE rejected
)
SELECT path, line_no, kind, CASE WHEN NOT still_rejected THEN replayed.id END AS id,
    CASE
        WHEN still_rejected THEN 'still_rejected'
        WHEN NOT listed THEN 'filtered_out'
        WHEN (kind, replayed.id) IN (SELECT (kind, id) FROM posts UNION SELECT (kind, id) FROM new_rows)
            THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY kind, replayed.id, listed, still_rejected ORDER BY path, line_no) > 1
            THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
FROM replayed
