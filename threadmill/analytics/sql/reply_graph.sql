-- uses: replies
SELECT from_author, to_author, count(*) AS replies, count(DISTINCT link_id) AS threads,
    (to_author, from_author) IN (SELECT (from_author, to_author) FROM replies) AS mutual
FROM replies
GROUP BY from_author, to_author
