-- uses: checked_lines
WITH unsigned AS (
    SELECT path, line_no, field, 1::HUGEINT << 64 AS modulus,
        CASE
            WHEN json_type = 'integer' AND try_cast(text AS BIGINT) IS NOT NULL THEN (text::BIGINT + modulus) % modulus
            WHEN json_type IN ('integer', 'float')
                THEN least(trunc(least(greatest(text::DOUBLE, 0), 1e20))::HUGEINT, modulus - 1)
            WHEN regexp_full_match(text, '\+?[0-9]+') THEN coalesce(try_cast(text AS UBIGINT), 0)
            ELSE 0
        END::DECIMAL(20, 0) AS seconds
    FROM line_fields
    WHERE field IN ('created_utc', 'edited', 'retrieved_on')
)
SELECT path, line_no, id,
    max(seconds) FILTER (field = 'created_utc') AS created_utc,
    max(seconds) FILTER (field = 'edited') AS edited,
    max(seconds) FILTER (field = 'retrieved_on') AS retrieved_on
FROM checked_lines JOIN unsigned USING (path, line_no)
WHERE valid
GROUP BY path, line_no, id
