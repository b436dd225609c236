-- uses: checked_lines posts
SELECT kind, id, path, line_no, author, subreddit, score, created_utc
FROM checked_lines LEFT JOIN load_ledger USING (path) ANTI JOIN posts USING (kind, id)
WHERE loadable AND (is_done IS NULL OR (NOT is_done AND line_no > total_lines))
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
