-- uses: catalogue
WITH rated AS (SELECT source, CASE WHEN coalesce(episodes, 0) >= 61 THEN 4 WHEN coalesce(episodes, 0) >= 29 THEN 3
            WHEN coalesce(episodes, 0) >= 16 THEN 2 WHEN coalesce(episodes, 0) >= 7 THEN 1 ELSE 0 END AS bucket, score FROM current_catalogue WHERE score <> 0)
SELECT 'source_bucket' AS level, source, CAST(bucket AS INTEGER) AS bucket, count(*) AS n_items,
       CAST(sum(score) AS DOUBLE) / count(*) AS mean_score FROM rated GROUP BY source, bucket
UNION ALL
SELECT 'source', source, NULL, count(*), CAST(sum(score) AS DOUBLE) / count(*) FROM rated GROUP BY source
UNION ALL
SELECT 'bucket', NULL, CAST(bucket AS INTEGER), count(*), CAST(sum(score) AS DOUBLE) / count(*) FROM rated GROUP BY bucket
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(score) AS DOUBLE) / nullif(count(*), 0) FROM rated
