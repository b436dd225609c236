-- uses: format_violations line_times
-- Every line with its stored form, times as epoch seconds, and what a load makes of it.
SELECT path, line_no, line, kind, doc, created_utc, edited, retrieved_on,
    doc ->> 'id' AS id, doc ->> 'author' AS author, doc ->> 'subreddit' AS subreddit,
    coalesce(doc ->> 'permalink', '') AS permalink, try_cast(doc ->> 'score' AS BIGINT) AS score,
    doc ->> 'title' AS title, doc ->> 'selftext' AS selftext, doc ->> 'url' AS url,
    try_cast(doc ->> 'is_self' AS BOOLEAN) AS is_self, try_cast(doc ->> 'num_comments' AS INTEGER) AS num_comments,
    CASE WHEN kind = 'submission' THEN coalesce(doc ->> 'domain', '') END AS domain,
    CASE WHEN kind = 'submission' THEN coalesce(try_cast(doc ->> 'stickied' AS BOOLEAN), false) END AS stickied,
    NULL::VARCHAR AS subreddit_id, doc ->> 'body' AS body, doc ->> 'link_id' AS link_id,
    CASE
        WHEN json_type(doc, 'parent_id') IN ('BIGINT', 'UBIGINT') THEN 'unknown-' || (doc ->> 'parent_id')
        WHEN kind = 'comment' THEN coalesce(doc ->> 'parent_id', '')
    END AS parent_id,
    lower(subreddit) AS community,
    n_violations IS NULL AS valid,
    valid AND created_utc + edited + retrieved_on IS NOT NULL
        AND (kind = 'submission' OR try_cast(score AS INTEGER) IS NOT NULL) AS sound,
    entry IS NOT NULL AS listed,
    sound AND listed AS loadable,
    NOT valid OR (listed AND NOT sound) AS rejected
FROM parsed_lines
LEFT JOIN line_times USING (path, line_no)
LEFT JOIN (SELECT path, line_no, count(*) AS n_violations FROM format_violations GROUP BY ALL) USING (path, line_no)
LEFT JOIN (SELECT DISTINCT lower(subreddit) AS entry FROM allow_list) ON entry = lower(doc ->> 'subreddit')
