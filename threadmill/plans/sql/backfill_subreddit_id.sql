-- uses: checked_lines
WITH known AS (
    SELECT community, doc ->> 'subreddit_id' AS known_id
    FROM checked_lines
    WHERE valid AND known_id != ''
    GROUP BY community, known_id
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, known_id) = 1
)
SELECT id, subreddit, coalesce(stored.subreddit_id, known_id) AS subreddit_id,
    CASE WHEN stored.subreddit_id IS NOT NULL THEN 'kept' WHEN known_id IS NOT NULL THEN 'filled' ELSE 'unknown' END
    AS outcome
FROM stored_submissions AS stored LEFT JOIN known ON community = lower(subreddit)
