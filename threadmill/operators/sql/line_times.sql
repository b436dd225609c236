-- uses: line_fields
-- The three times of each line as epoch seconds; null where a table cannot hold them.
SELECT path, line_no,
    max(seconds) FILTER (field = 'created_utc') AS created_utc,
    max(seconds) FILTER (field = 'edited') AS edited,
    max(seconds) FILTER (field = 'retrieved_on') AS retrieved_on
FROM (
    SELECT *,
        CASE
            WHEN json_type IN ('integer', 'float') THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN coalesce(try_cast(text AS BIGINT), 0)
            ELSE 0
        END AS seconds
    FROM line_fields
    WHERE field IN ('created_utc', 'edited', 'retrieved_on')
)
WHERE seconds BETWEEN -8334601228800 AND 8210266876799
GROUP BY ALL
