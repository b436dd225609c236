-- Both stored tables as one, with times as epoch seconds.
SELECT *, lower(subreddit) AS community, coalesce(author NOT IN ('', '[deleted]'), false) AS named,
    CASE WHEN created_utc >= epoch(DATE '1990-01-01') AND created_utc < epoch(DATE '2100-01-01') THEN created_utc END
    AS dated_at,
    DATE '1970-01-01' + (dated_at // 86400)::INTEGER AS created_day,
    date_trunc('month', created_day)::DATE AS created_month,
    CASE kind WHEN 'submission' THEN 't3_' ELSE 't1_' END || id AS full_id
FROM (
    SELECT * REPLACE (
        floor(epoch(created_utc))::BIGINT AS created_utc,
        floor(epoch(edited))::BIGINT AS edited,
        floor(epoch(retrieved_on))::BIGINT AS retrieved_on
    ), epoch_us(edited) > 0 AS was_edited
    FROM (
        SELECT 'submission' AS kind, * FROM stored_submissions
        UNION ALL BY NAME
        SELECT 'comment' AS kind, * FROM stored_comments
    )
)
