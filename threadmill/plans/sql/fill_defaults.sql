-- uses: checked_lines
SELECT path, line_no, kind, id, domain, stickied, permalink FROM checked_lines WHERE valid
