-- uses: posts
SELECT kind, id, lower(word) AS keyword, count(*) AS mentions, community, created_utc
FROM (SELECT *, unnest(regexp_extract_all(concat_ws(' ', title, selftext, body), '[\p{L}\p{N}]+')) AS word FROM posts)
WHERE keyword IN ('mitrelam', 'dubrutral', 'birétil', 'зазо')
GROUP BY ALL
