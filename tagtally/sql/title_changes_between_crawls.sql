-- uses: catalogue
SELECT * FROM (
    SELECT item_id, crawled_at,
           lag(crawled_at) OVER w AS prev_crawled_at,
           CAST(score AS DOUBLE) - CAST(lag(score) OVER w AS DOUBLE) AS score_change,
           completed - lag(completed) OVER w AS completed_change,
           dropped - lag(dropped) OVER w AS dropped_change,
           CAST(list_sum(votes) - lag(list_sum(votes)) OVER w AS BIGINT) AS votes_change
    FROM crawls
    WINDOW w AS (PARTITION BY item_id ORDER BY crawled_at, drop_file))
WHERE prev_crawled_at IS NOT NULL
