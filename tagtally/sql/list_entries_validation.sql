SELECT update_id, received_at, checks FROM (
    SELECT update_id, received_at, list_filter([
        CASE WHEN (CASE lower(translate(regexp_replace(status, '^\s+|\s+$', '', 'g'), '_-', '  '))
             WHEN 'watching' THEN 'Watching' WHEN 'completed' THEN 'Completed' WHEN 'on hold' THEN 'On-Hold'
             WHEN 'dropped' THEN 'Dropped' WHEN 'plan to watch' THEN 'Plan to Watch' END) IS NULL THEN 'status' END,
        CASE WHEN (CASE lower(translate(regexp_replace(status, '^\s+|\s+$', '', 'g'), '_-', '  '))
             WHEN 'watching' THEN 'Watching' WHEN 'completed' THEN 'Completed' WHEN 'on hold' THEN 'On-Hold'
             WHEN 'dropped' THEN 'Dropped' WHEN 'plan to watch' THEN 'Plan to Watch' END) IS NOT NULL
              AND status NOT IN ('Watching', 'Completed', 'On-Hold', 'Dropped', 'Plan to Watch') THEN 'status_form' END,
        CASE WHEN score IS NOT NULL AND NOT score BETWEEN 1 AND 10 THEN 'score' END,
        CASE WHEN episodes_seen IS NULL OR episodes_seen < 0 THEN 'episodes' END,
        CASE WHEN received_at < updated_at THEN 'clock' END], lambda x: x IS NOT NULL) AS checks
    FROM list_entries)
WHERE len(checks) > 0
