-- uses: checked_lines
SELECT kind, id, count(*) AS copies, count(DISTINCT path) AS n_files,
    count(DISTINCT (
        author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
        stickied, subreddit, title, url, body, link_id, parent_id
    )) AS versions,
    min(path) AS first_path, first(line_no ORDER BY path, line_no) AS first_line_no,
    max(path) AS last_path, last(line_no ORDER BY path, line_no) AS last_line_no
FROM checked_lines
WHERE sound
GROUP BY ALL
HAVING copies > 1
