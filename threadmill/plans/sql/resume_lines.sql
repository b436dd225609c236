SELECT path, line_no, line
FROM dump_lines LEFT JOIN load_ledger USING (path)
WHERE is_done IS NULL OR (NOT is_done AND line_no > total_lines)
