-- uses: posts
-- The comments in which one named author answers another.
SELECT answer.author AS from_author, parent.author AS to_author, answer.link_id
FROM posts AS answer JOIN posts AS parent ON answer.parent_id = parent.full_id
WHERE answer.named AND parent.named AND answer.author != parent.author
