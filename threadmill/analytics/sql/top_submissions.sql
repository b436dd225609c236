-- uses: posts
SELECT community, created_month,
    (row_number() OVER (PARTITION BY community, created_month ORDER BY score DESC, id))::INTEGER AS rank_no,
    id, author, title, score
FROM posts
WHERE kind = 'submission' AND community IS NOT NULL AND dated_at IS NOT NULL AND score IS NOT NULL
QUALIFY rank_no <= 10
