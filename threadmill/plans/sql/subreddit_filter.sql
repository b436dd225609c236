-- uses: checked_lines
SELECT path, line_no, kind, id, subreddit FROM checked_lines WHERE valid AND listed
