-- uses: checked_lines
SELECT community, kind, doc AS line FROM checked_lines WHERE valid AND listed
