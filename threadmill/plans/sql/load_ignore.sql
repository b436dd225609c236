-- uses: checked_lines
SELECT kind, id, author, created_utc, domain, edited, is_self, num_comments, permalink, retrieved_on, score, selftext,
    stickied, subreddit, subreddit_id, title, url, body, link_id, parent_id
FROM checked_lines
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
