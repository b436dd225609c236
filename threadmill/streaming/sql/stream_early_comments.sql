-- uses: posts
SELECT answer.id AS comment_id, thread.id AS submission_id, thread.community, answer.author,
    answer.dated_at - thread.dated_at AS delay_seconds
FROM posts AS answer JOIN posts AS thread ON answer.link_id = thread.full_id
WHERE thread.kind = 'submission' AND delay_seconds BETWEEN 0 AND 3600
