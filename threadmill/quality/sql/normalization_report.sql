-- uses: checked_lines
WITH inspected AS (
    SELECT path, line_no,
        unnest(
            ['created_utc', 'edited', 'retrieved_on']
            || CASE kind WHEN 'submission' THEN ['domain', 'stickied'] ELSE ['permalink', 'parent_id'] END
        ) AS field
    FROM checked_lines
    WHERE loadable
)
SELECT path, field,
    CASE
        WHEN coalesce(json_type, 'null') = 'null' THEN 'defaulted'
        WHEN field = 'parent_id' AND json_type = 'integer' THEN 'numeric_parent'
        WHEN field NOT IN ('created_utc', 'edited', 'retrieved_on') THEN NULL
        WHEN json_type = 'boolean' THEN 'boolean_' || text
        WHEN json_type = 'string' AND (NOT regexp_full_match(text, '[+-]?[0-9]+') OR try_cast(text AS BIGINT) IS NULL)
            THEN 'unreadable_string'
    END AS fallback,
    count(*) AS n_lines, min(line_no) AS first_line_no
FROM inspected LEFT JOIN line_fields USING (path, line_no, field)
WHERE fallback IS NOT NULL
GROUP BY ALL
