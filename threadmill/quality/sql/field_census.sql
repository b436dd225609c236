-- uses: declared_fields line_fields
SELECT kind, field, json_type, field_type IS NOT NULL AS declared, count(*) AS n_lines,
    count(DISTINCT path) AS n_files, min(path) AS first_path, max(path) AS last_path
FROM line_fields LEFT JOIN declared_fields USING (kind, field)
GROUP BY ALL
