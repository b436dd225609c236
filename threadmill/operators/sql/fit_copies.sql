-- uses: checked_lines posts
-- The stored rows, which have no path, and the loadable lines, unless they hold U+0000.
SELECT * FROM (SELECT * FROM posts UNION ALL BY NAME SELECT * FROM checked_lines WHERE loadable)
WHERE NOT contains(
    concat(id, author, domain, permalink, selftext, subreddit, subreddit_id, title, url, body, link_id, parent_id),
    chr(0)
)
