WITH summarised AS (
    SELECT lower(subreddit) AS community, count(DISTINCT id) AS ids,
        count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM stored_submissions)) AS lacking
    FROM stored_summary
    GROUP BY community
), loaded AS (
    SELECT lower(subreddit) AS community, count(*) AS ids,
        count(*) FILTER (id NOT IN (SELECT id FROM stored_summary WHERE id IS NOT NULL)) AS lacking
    FROM stored_submissions
    GROUP BY community
)
SELECT community, coalesce(summarised.ids, 0) AS summary_ids, coalesce(summarised.lacking, 0) AS not_loaded,
    coalesce(loaded.ids, 0) AS stored_ids, coalesce(loaded.lacking, 0) AS not_in_summary,
    (summary_ids - not_loaded) / nullif(summary_ids, 0) AS loaded_share
FROM (SELECT DISTINCT lower(subreddit) AS community FROM allow_list)
LEFT JOIN summarised USING (community)
LEFT JOIN loaded USING (community)
