-- uses: catalogue
WITH dated AS (
    SELECT item_id, crawled_at, drop_file,
           TRY_CAST(regexp_extract(drop_file, '(?:^|/)([0-9]{4})/([0-9]{2})/[0-9]{2}(?:/|$)', 1) || '-'
                    || regexp_extract(drop_file, '(?:^|/)([0-9]{4})/([0-9]{2})/[0-9]{2}(?:/|$)', 2) || '-01' AS DATE) AS month
    FROM catalogue WHERE item_id IS NOT NULL
),
latest AS (
    SELECT item_id, month, max(struct_pack(c := crawled_at, d := drop_file)) AS version FROM dated GROUP BY item_id, month
),
compared AS (
    SELECT *, max(version) OVER (PARTITION BY item_id ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
    FROM latest
)
SELECT month, count(*) AS n_titles, count(*) FILTER (WHERE stored IS NULL) AS n_inserted,
       count(*) FILTER (WHERE version > stored) AS n_updated, count(*) FILTER (WHERE version <= stored) AS n_stale,
       sum(count(*) FILTER (WHERE stored IS NULL)) OVER (ORDER BY month NULLS FIRST) AS n_stored
FROM compared GROUP BY month
