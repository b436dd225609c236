-- uses: checked_lines
SELECT path, line_no, field, reason, line FROM format_violations JOIN dump_lines USING (path, line_no)
UNION ALL
SELECT * FROM (
    SELECT path, line_no,
        unnest([
            CASE WHEN created_utc IS NULL THEN 'created_utc' END,
            CASE WHEN edited IS NULL THEN 'edited' END,
            CASE WHEN retrieved_on IS NULL THEN 'retrieved_on' END,
            CASE WHEN kind = 'comment' AND try_cast(score AS INTEGER) IS NULL THEN 'score' END
        ]) AS field,
        'out_of_range', line
    FROM checked_lines
    WHERE valid AND listed
)
WHERE field IS NOT NULL
