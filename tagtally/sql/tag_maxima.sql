-- uses: catalogue
WITH ts AS (
    SELECT tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
    FROM occurrences WHERE tag <> 'Unknown' GROUP BY tag
), cot AS (
    SELECT tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
    FROM occurrences WHERE list_contains(tags, 'Comedy') AND tag <> 'Unknown' AND tag <> 'Comedy'
    GROUP BY tag HAVING count(score) > 0
)
SELECT 'tags' AS scope, max(n_items) AS max_items, max(avg_views) AS max_views FROM ts
UNION ALL
SELECT 'cotags', max(n_items), max(avg_views) FROM cot
