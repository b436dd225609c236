SELECT community, domain, count(*) AS links, links / sum(links) OVER (PARTITION BY community) AS link_share,
    median(score::DECIMAL(38, 1))::DOUBLE AS median_score,
    rank() OVER (PARTITION BY community ORDER BY links DESC) AS rank_no
FROM (SELECT lower(subreddit) AS community, lower(domain) AS domain, score FROM stored_submissions WHERE NOT is_self)
WHERE community IS NOT NULL AND domain != ''
GROUP BY community, domain
