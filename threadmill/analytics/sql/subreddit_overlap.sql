WITH members AS (
    SELECT author, lower(subreddit) AS community, count(*) OVER (PARTITION BY community) AS authors
    FROM stored_summary
    WHERE author NOT IN ('', '[deleted]') AND subreddit IS NOT NULL
    GROUP BY author, community
)
SELECT a.community AS community_a, b.community AS community_b, a.authors AS authors_a, b.authors AS authors_b,
    count(*) AS shared_authors, shared_authors / (authors_a + authors_b - shared_authors) AS jaccard
FROM members AS a JOIN members AS b ON a.author = b.author AND a.community < b.community
GROUP BY community_a, community_b, authors_a, authors_b
