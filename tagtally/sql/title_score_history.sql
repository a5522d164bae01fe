-- uses: catalogue
SELECT item_id, count(*) AS n_crawls, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
       CAST(arg_min_null(score, (crawled_at, drop_file)) AS DOUBLE) AS first_score,
       CAST(arg_max_null(score, (crawled_at, drop_file)) AS DOUBLE) AS last_score,
       arg_max_null(completed, (crawled_at, drop_file)) - arg_min_null(completed, (crawled_at, drop_file)) AS completed_growth
FROM crawls GROUP BY item_id
