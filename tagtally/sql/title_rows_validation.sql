SELECT anime_id, drop_file, crawled_at, checks FROM (
    SELECT anime_id, drop_file, crawled_at, list_filter([
        CASE WHEN TRY_CAST(regexp_extract(anime_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN 'id' END,
        CASE WHEN NOT coalesce(score IS NULL OR regexp_replace(score, '^\s+|\s+$', '', 'g') = 'Unknown'
                     OR TRY_CAST(regexp_extract(score, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38,9)) BETWEEN 1 AND 10, false) THEN 'score' END,
        CASE WHEN NOT (episodes IS NULL OR regexp_replace(episodes, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_matches(episodes, '^\s*[0-9]+\s*$')) THEN 'episodes' END,
        CASE WHEN watching IS NULL OR NOT regexp_matches(watching, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR completed IS NULL OR NOT regexp_matches(completed, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR on_hold IS NULL OR NOT regexp_matches(on_hold, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR dropped IS NULL OR NOT regexp_matches(dropped, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR plan_to_watch IS NULL OR NOT regexp_matches(plan_to_watch, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') THEN 'counts' END,
        CASE WHEN (score_1 IS NULL OR NOT (regexp_matches(score_1, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_1, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_2 IS NULL OR NOT (regexp_matches(score_2, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_2, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_3 IS NULL OR NOT (regexp_matches(score_3, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_3, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_4 IS NULL OR NOT (regexp_matches(score_4, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_4, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_5 IS NULL OR NOT (regexp_matches(score_5, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_5, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_6 IS NULL OR NOT (regexp_matches(score_6, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_6, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_7 IS NULL OR NOT (regexp_matches(score_7, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_7, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_8 IS NULL OR NOT (regexp_matches(score_8, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_8, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_9 IS NULL OR NOT (regexp_matches(score_9, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_9, '^\s+|\s+$', '', 'g') = 'Unknown') OR score_10 IS NULL OR NOT (regexp_matches(score_10, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_replace(score_10, '^\s+|\s+$', '', 'g') = 'Unknown')) OR ((regexp_matches(score_1, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_2, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_3, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_4, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_5, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_6, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_7, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_8, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_9, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') OR regexp_matches(score_10, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$')) AND (regexp_replace(score_1, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_2, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_3, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_4, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_5, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_6, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_7, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_8, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_9, '^\s+|\s+$', '', 'g') = 'Unknown' OR regexp_replace(score_10, '^\s+|\s+$', '', 'g') = 'Unknown')) THEN 'votes' END,
        CASE WHEN genres IS NULL OR genres = '' THEN 'tags' END], lambda x: x IS NOT NULL) AS checks
    FROM title_rows WHERE anime_id IS DISTINCT FROM 'anime_id')
WHERE len(checks) > 0
