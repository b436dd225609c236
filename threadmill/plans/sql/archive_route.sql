SELECT path, CASE WHEN contains(path, 'RS_') THEN 'submission' ELSE 'comment' END AS kind
FROM archive_files
WHERE len(string_split(path, '/')) = 2
