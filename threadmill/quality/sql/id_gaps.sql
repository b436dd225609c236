-- uses: checked_lines
WITH numbers AS (
    SELECT DISTINCT kind,
        list_reduce(
            [instr('0123456789abcdefghijklmnopqrstuvwxyz', digit) - 1 FOR digit IN string_split(id, '')],
            lambda so_far, digit: 36 * so_far + digit
        ) AS number
    FROM checked_lines
    WHERE valid AND regexp_full_match(id, '[0-9a-z]{1,12}')
)
SELECT kind, lag(number) OVER (PARTITION BY kind ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    number - first_missing AS n_missing
FROM numbers
QUALIFY n_missing > 0
