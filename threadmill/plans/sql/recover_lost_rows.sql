-- uses: checked_lines posts
SELECT kind, id, subreddit, path, line_no,
    CASE WHEN line_no > total_lines THEN 'never_read' ELSE 'not_stored' END AS cause
FROM checked_lines JOIN load_ledger USING (path) ANTI JOIN posts USING (kind, id)
WHERE loadable AND (is_done OR line_no <= total_lines)
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
