-- uses: checked_lines
SELECT kind, id, path, line_no, author, subreddit, score, retrieved_on
FROM checked_lines
WHERE sound
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
