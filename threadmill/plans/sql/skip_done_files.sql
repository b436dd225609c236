SELECT path, octet_length(content) AS n_bytes
FROM archive_files
WHERE len(string_split(path, '/')) = 2 AND path NOT IN (SELECT path FROM load_ledger WHERE is_done)
