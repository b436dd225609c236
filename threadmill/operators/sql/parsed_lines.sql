-- Every line with its kind, and as doc its text if that is one strict JSON object without repeated keys.
-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT path, line_no, line, kind,
    CASE WHEN len(json_keys(object)) = len(list_distinct(json_keys(object))) THEN object END AS doc
FROM (
    SELECT *, CASE WHEN contains(path, 'RS_') THEN 'submission' ELSE 'comment' END AS kind,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{')
            AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
        THEN text END AS object
    FROM (SELECT *, regexp_replace(line, '^\x00+', '') AS text FROM dump_lines)
)
