-- uses: checked_lines posts
SELECT kind, id, path, line_no, stored.id IS NULL AS inserted,
    IF(inserted, delivered.author, stored.author) AS author,
    IF(inserted, delivered.score, stored.score) AS score,
    IF(inserted, delivered.retrieved_on, stored.retrieved_on) AS retrieved_on
FROM checked_lines AS delivered LEFT JOIN posts AS stored USING (kind, id)
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
