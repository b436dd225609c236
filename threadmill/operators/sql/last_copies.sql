-- uses: checked_lines
-- What an updating load applies: the last loadable copy of each id.
SELECT * FROM checked_lines
WHERE loadable
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY path DESC, line_no DESC) = 1
