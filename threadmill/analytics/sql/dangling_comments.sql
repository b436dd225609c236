-- uses: posts
SELECT answer.id, answer.link_id, answer.parent_id,
    CASE WHEN thread.id IS NOT NULL THEN 'ok' WHEN left(answer.link_id, 3) = 't3_' THEN 'missing' ELSE 'unusable' END
    AS link_status,
    CASE
        WHEN parent.kind = 'comment' AND answer.link_id != parent.link_id THEN 'other_thread'
        WHEN parent.kind = 'submission' AND answer.link_id != answer.parent_id THEN 'other_thread'
        WHEN parent.kind IS NOT NULL THEN 'ok'
        WHEN left(answer.parent_id, 3) IN ('t1_', 't3_') THEN 'missing'
        ELSE 'unusable'
    END AS parent_status
FROM stored_comments AS answer
LEFT JOIN stored_submissions AS thread ON answer.link_id = 't3_' || thread.id
LEFT JOIN posts AS parent ON answer.parent_id = parent.full_id
WHERE link_status != 'ok' OR parent_status != 'ok'
