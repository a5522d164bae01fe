-- uses: catalogue
WITH rated AS (SELECT CASE WHEN coalesce(episodes, 0) >= 61 THEN 4 WHEN coalesce(episodes, 0) >= 29 THEN 3
            WHEN coalesce(episodes, 0) >= 16 THEN 2 WHEN coalesce(episodes, 0) >= 7 THEN 1 ELSE 0 END AS bucket, score FROM current_catalogue WHERE score <> 0)
SELECT CAST(b.bucket AS INTEGER) AS bucket, count(r.score) AS n_items,
       CAST(sum(r.score) AS DOUBLE) / nullif(count(r.score), 0) AS mean_score
FROM range(5) AS b(bucket) LEFT JOIN rated r ON r.bucket = b.bucket
GROUP BY b.bucket
