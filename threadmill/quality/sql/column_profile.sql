WITH cells AS (
    SELECT 'stored_submissions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_submissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_comments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_comments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_summary', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_summary)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT table_name, column_name, data_type,
        CASE data_type
            WHEN 'VARCHAR' THEN '' WHEN 'BOOLEAN' THEN 'false'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN to_timestamp(0)::VARCHAR
        END AS fallback
    FROM information_schema.columns
    WHERE table_name IN ('stored_submissions', 'stored_comments', 'stored_summary')
)
SELECT table_name, column_name, count(cells.table_name) AS n_rows, n_rows - count(cell) AS n_null,
    count(*) FILTER (cell = fallback) AS n_default, count(DISTINCT cell) AS n_distinct,
    max(strlen(cell)) FILTER (data_type = 'VARCHAR') AS max_bytes
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
