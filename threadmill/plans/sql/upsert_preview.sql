-- uses: last_copies posts
WITH compared AS (
    SELECT kind, id, stored.full_id IS NULL AS is_new,
        try_cast(delivered.score::HUGEINT - stored.score AS BIGINT) AS score_change,
        [
            name FOR name IN [
                'author', 'body', 'created_utc', 'domain', 'edited', 'is_self', 'link_id', 'num_comments', 'parent_id',
                'permalink', 'retrieved_on', 'score', 'selftext', 'stickied', 'subreddit', 'title', 'url'
            ] IF (to_json(delivered) ->> name) IS DISTINCT FROM (to_json(stored) ->> name)
        ] AS changed
    FROM last_copies AS delivered LEFT JOIN posts AS stored USING (kind, id)
)
SELECT kind, id, CASE WHEN is_new THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS outcome,
    CASE WHEN outcome = 'update' THEN array_to_string(changed, ',') ELSE '' END AS changed_columns, score_change
FROM compared
