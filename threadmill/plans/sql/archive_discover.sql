SELECT path, split_part(path, '/', 1) AS folder, row_number() OVER (PARTITION BY folder ORDER BY path) AS file_no,
    octet_length(content) AS n_bytes, CASE WHEN contains(path, 'RS_') THEN 'submission' ELSE 'comment' END AS kind,
    CASE WHEN is_done THEN 'done' WHEN NOT is_done THEN 'begun' ELSE 'new' END AS state,
    coalesce(total_lines, 0) AS lines_read
FROM archive_files LEFT JOIN load_ledger USING (path)
WHERE len(string_split(path, '/')) = 2
