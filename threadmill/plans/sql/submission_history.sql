-- uses: checked_lines
WITH crawls AS (
    SELECT * FROM checked_lines
    WHERE loadable AND kind = 'submission'
    QUALIFY row_number() OVER (PARTITION BY id, retrieved_on ORDER BY path DESC, line_no DESC) = 1
), changes AS (
    SELECT *, (author, title, selftext, score, num_comments) AS state FROM crawls
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY retrieved_on)
)
SELECT id, row_number() OVER in_time AS version_no, author, title, selftext, score, num_comments,
    retrieved_on AS valid_from, lead(retrieved_on) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY retrieved_on)
