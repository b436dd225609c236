WITH files AS (
    SELECT path, octet_length(content) AS n_bytes, least(n_bytes + 4096, 64 << 20) AS work
    FROM archive_files
    WHERE len(string_split(path, '/')) = 2
), sized AS (
    SELECT *, least(greatest((sum(work) OVER () + 7) // 8, 64 << 10), 64 << 20) AS task_bytes,
        least(work, task_bytes) AS share
    FROM files
)
SELECT path, n_bytes, ((sum(share) OVER (ORDER BY n_bytes DESC, path) - share) // task_bytes)::INTEGER AS task
FROM sized
