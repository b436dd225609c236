-- uses: checked_lines
SELECT path, count(*) AS total_lines, sum(strlen(line))::BIGINT AS total_read, true AS is_done,
    count(*) FILTER (loadable AND copy_no = 1) AS loaded_rows,
    count(created_utc) FILTER (kind = 'submission' AND valid) AS summary_rows,
    count(*) FILTER (rejected) AS quarantined_lines
FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id, loadable ORDER BY line_no > 20, path, line_no) AS copy_no
    FROM checked_lines
)
GROUP BY path
