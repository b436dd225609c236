-- uses: checked_lines
SELECT path, line_no, kind, id, created_utc, edited, retrieved_on FROM checked_lines WHERE valid
