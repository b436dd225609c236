-- uses: parsed_lines
-- One row per top-level field of a well-formed line, with its JSON type and its value as text.
SELECT parsed_lines.path, line_no, kind, member.key AS field, member.value ->> '$' AS text,
    CASE member.type
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE CASE WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer' ELSE 'float' END
    END AS json_type
FROM parsed_lines, json_each(doc) AS member
