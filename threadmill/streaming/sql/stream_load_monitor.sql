-- uses: checked_lines
SELECT path, count(*) AS total_lines, sum(strlen(line))::BIGINT AS total_read, count(*) FILTER (loadable) AS kept,
    count(*) FILTER (rejected) AS rejected, avg(rejected::INTEGER) AS reject_share,
    min(line_no) FILTER (rejected) AS first_rejected_line
FROM checked_lines
GROUP BY path
