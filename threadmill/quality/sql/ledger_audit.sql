SELECT path,
    CASE
        WHEN count(line) = 0 THEN 'absent'
        WHEN is_done IS NULL THEN 'new'
        WHEN is_done AND count(line) = total_lines AND sum(strlen(line)) = total_read THEN 'done'
        WHEN is_done THEN 'done_mismatch'
        WHEN count(*) FILTER (line_no <= total_lines) = total_lines
            AND coalesce(sum(strlen(line)) FILTER (line_no <= total_lines), 0) = total_read THEN 'resumable'
        ELSE 'resume_mismatch'
    END AS status,
    nullif(count(line), 0) AS actual_lines, sum(strlen(line))::BIGINT AS actual_bytes, total_lines, total_read
FROM dump_lines FULL JOIN load_ledger USING (path)
GROUP BY path, total_lines, total_read, is_done
