-- uses: posts
SELECT answer.id, answer.author, answer.body, thread.title AS thread_title, parent.kind AS parent_kind,
    parent.author AS parent_author, coalesce(parent.body, parent.selftext) AS parent_text,
    answer.dated_at - parent.dated_at AS reply_seconds
FROM posts AS answer
LEFT JOIN stored_submissions AS thread ON answer.link_id = 't3_' || thread.id
LEFT JOIN posts AS parent ON answer.parent_id = parent.full_id
WHERE answer.kind = 'comment'
