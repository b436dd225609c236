-- uses: checked_lines
SELECT path, line_no, id, parent_id FROM checked_lines WHERE valid AND kind = 'comment'
