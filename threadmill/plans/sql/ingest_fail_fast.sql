-- uses: checked_lines posts
WITH added AS (
    SELECT min(path) AS path
    FROM checked_lines ANTI JOIN posts USING (kind, id)
    WHERE loadable AND path NOT IN (SELECT path FROM checked_lines WHERE rejected)
    GROUP BY kind, id
)
SELECT path, kind, CASE WHEN bool_or(rejected) THEN 'refused' ELSE 'loaded' END AS status,
    count(*) FILTER (rejected) AS rejected_lines, min(line_no) FILTER (rejected) AS first_rejected_line,
    (SELECT count(*) FROM added WHERE added.path = checked_lines.path) AS inserted
FROM checked_lines
GROUP BY path, kind
