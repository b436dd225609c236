WITH counted AS (
    SELECT lower(subreddit) AS community, lower(word) AS term, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(body, '[\p{L}\p{N}]+')) AS word FROM stored_comments)
    WHERE subreddit IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
    GROUP BY ALL
), weighted AS (
    SELECT *,
        occurrences * ln((SELECT count(DISTINCT community) FROM counted) / count(*) OVER (PARTITION BY term)) AS weight
    FROM counted
)
SELECT community, (row_number() OVER (PARTITION BY community ORDER BY round(weight, 6) DESC, term))::INTEGER AS rank_no,
    term, occurrences, weight
FROM weighted
QUALIFY rank_no <= 20
