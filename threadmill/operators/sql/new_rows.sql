-- uses: checked_lines posts
-- What a load of all lines adds: the first loadable copy of each id that is not stored.
SELECT * FROM checked_lines ANTI JOIN posts USING (kind, id)
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path, line_no) = 1
