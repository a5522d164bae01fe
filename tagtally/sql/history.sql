once AS (
    SELECT item_id, crawled_at, arg_max(struct_pack(n := name, s := source, t := tags, e := episodes), drop_file) AS f
    FROM catalogue WHERE item_id IS NOT NULL GROUP BY item_id, crawled_at
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR f IS DISTINCT FROM lag(f) OVER w THEN 1 ELSE 0 END AS starts
    FROM once WINDOW w AS (PARTITION BY item_id ORDER BY crawled_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY crawled_at) AS version FROM marked
),
versions AS (
    SELECT item_id, version, min(crawled_at) AS valid_from, arg_min(f, crawled_at) AS f, count(*) AS n_crawls
    FROM numbered GROUP BY item_id, version
),
history AS (
    SELECT item_id, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
           f.n AS name, f.s AS source, f.t AS tags, f.e AS episodes, n_crawls
    FROM versions
)
