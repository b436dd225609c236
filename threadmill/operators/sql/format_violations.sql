-- uses: declared_fields line_fields
-- Why lines are not valid: one row for a malformed line, else one for each offending field.
SELECT path, line_no, '' AS field, 'malformed_json' AS reason FROM parsed_lines WHERE doc IS NULL
UNION ALL
SELECT path, line_no, field, 'missing_field'
FROM parsed_lines JOIN declared_fields USING (kind) ANTI JOIN line_fields USING (path, line_no, field)
WHERE doc IS NOT NULL AND is_required
UNION ALL
SELECT path, line_no, field,
    CASE
        WHEN field_type IS NULL THEN 'unknown_field'
        WHEN field_type IN ('anything', json_type) OR (json_type = 'null' AND NOT is_required) THEN NULL
        WHEN field_type = 'time' AND json_type IN ('integer', 'float', 'string', 'boolean') THEN NULL
        WHEN field_type = 'string_or_int64' AND json_type = 'string' THEN NULL
        WHEN json_type != 'integer' THEN 'wrong_type'
        WHEN field_type IN ('int64', 'string_or_int64') AND try_cast(text AS BIGINT) IS NOT NULL THEN NULL
        WHEN field_type = 'int32' AND try_cast(text AS INTEGER) IS NOT NULL THEN NULL
        WHEN field_type = 'uint64' AND try_cast(text AS UBIGINT) IS NOT NULL THEN NULL
        WHEN field_type IN ('int32', 'int64', 'uint64') THEN 'out_of_range'
        ELSE 'wrong_type'
    END AS reason
FROM line_fields LEFT JOIN declared_fields USING (kind, field)
WHERE reason IS NOT NULL
