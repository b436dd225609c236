-- uses: checked_lines posts
SELECT kind, id, path, line_no FROM checked_lines ANTI JOIN posts USING (kind, id) WHERE loadable
