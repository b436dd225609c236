-- uses: posts
SELECT thread.id, thread.num_comments, count(answer.id) AS n_comments,
    count(*) FILTER (answer.parent_id = answer.link_id) AS top_level,
    count(DISTINCT answer.author) FILTER (answer.named) AS participants, thread.num_comments - n_comments AS shortfall,
    min(answer.dated_at - thread.dated_at) AS first_reply_seconds,
    first(answer.id ORDER BY answer.score DESC, answer.id) FILTER (answer.score IS NOT NULL) AS best_comment_id
FROM posts AS thread LEFT JOIN posts AS answer ON answer.link_id = thread.full_id
WHERE thread.kind = 'submission'
GROUP BY thread.id, thread.num_comments
