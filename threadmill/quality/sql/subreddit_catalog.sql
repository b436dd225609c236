-- uses: checked_lines
SELECT community, bool_or(listed) AS listed,
    count(DISTINCT id) FILTER (kind = 'submission') AS submissions,
    count(DISTINCT id) FILTER (kind = 'comment') AS comments,
    count(line) AS n_lines, coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes, count(DISTINCT subreddit) AS spellings,
    min(created_utc) FILTER (created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01'))
    AS first_created,
    max(created_utc) FILTER (created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01'))
    AS last_created
FROM (
    SELECT * FROM checked_lines WHERE sound
    UNION ALL BY NAME
    SELECT lower(subreddit) AS community, true AS listed FROM allow_list
)
GROUP BY community
