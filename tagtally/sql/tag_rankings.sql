-- uses: catalogue
WITH ts AS (
    SELECT tag, count(*) AS n_items,
           CAST(CASE WHEN sum(views) >= 0 THEN sum(views) // count(*) ELSE -((-(sum(views)) + count(*) - 1) // count(*)) END AS BIGINT) AS avg_views,
           CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS avg_score
    FROM occurrences WHERE tag <> 'Unknown' GROUP BY tag
),
full_stats AS (SELECT *, CAST(n_items AS DOUBLE) / (SELECT max(n_items) FROM ts) * 10 + CAST(avg_views AS DOUBLE) / nullif((SELECT max(avg_views) FROM ts), 0) * 10 + avg_score AS composite FROM ts),
keyed AS (
    SELECT 'score' AS ranking, avg_score AS value, * FROM full_stats
    UNION ALL SELECT 'count', CAST(n_items AS DOUBLE), * FROM full_stats
    UNION ALL SELECT 'views', CAST(avg_views AS DOUBLE), * FROM full_stats
    UNION ALL SELECT 'composite', composite, * FROM full_stats
)
SELECT ranking, rank, tag, n_items, avg_views, avg_score, composite FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ranking ORDER BY value DESC NULLS LAST, tag) AS INTEGER) AS rank
    FROM keyed)
WHERE rank <= 10
