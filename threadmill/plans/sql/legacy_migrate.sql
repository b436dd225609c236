SELECT id, author, body, floor(epoch(created_utc))::BIGINT AS created_utc, floor(epoch(edited))::BIGINT AS edited,
    link_id, parent_id, permalink, floor(epoch(retrieved_on))::BIGINT AS retrieved_on, score, subreddit
FROM (
    SELECT * FROM stored_comments
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(score AS INTEGER) AS score), '' AS permalink
    FROM legacy_comments ANTI JOIN stored_comments USING (id)
    WHERE score IS NULL OR (regexp_full_match(score, '[+-]?[0-9]+') AND try_cast(score AS INTEGER) IS NOT NULL)
)
