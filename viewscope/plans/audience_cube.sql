-- Audience for every combination of game, language and start hour, subtotals included.
WITH flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM stream_snapshots
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name FROM game_dim GROUP BY 1
), named AS (
    SELECT CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
                ELSE coalesce(d.game_name, 'Unknown') END AS game_name,
           s.language, s.id, s.viewer_count,
           CAST(extract(hour FROM CASE WHEN regexp_matches(s.started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(s.started_at, '(Z|[+-]\d{2}:\d{2})$') THEN s.started_at ELSE s.started_at || 'Z' END AS TIMESTAMPTZ) END AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day
    FROM stream_snapshots s CROSS JOIN flag f
    LEFT JOIN dim d ON d.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
)
SELECT grouping(game_name) = 0 AS by_game, grouping(language) = 0 AS by_language, grouping(hour_of_day) = 0 AS by_hour,
       game_name, language, hour_of_day, count(*) AS stream_count, count(DISTINCT id) AS broadcasts,
       avg(viewer_count) AS avg_viewers, CAST(sum(viewer_count) AS BIGINT) AS total_viewers, max(viewer_count) AS max_viewers
FROM named GROUP BY CUBE (game_name, language, hour_of_day) HAVING count(*) > 0
