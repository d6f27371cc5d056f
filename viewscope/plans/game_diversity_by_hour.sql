-- Per UTC start hour: rows and distinct named games.
WITH flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM stream_snapshots
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), named AS (
    SELECT CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
                ELSE coalesce(d.game_name, 'Unknown') END AS game_name,
           s.viewer_count, CASE WHEN regexp_matches(s.started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(s.started_at, '(Z|[+-]\d{2}:\d{2})$') THEN s.started_at ELSE s.started_at || 'Z' END AS TIMESTAMPTZ) END AS start_utc
    FROM stream_snapshots s CROSS JOIN flag f
    LEFT JOIN dim d ON d.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
)
SELECT CAST(extract(hour FROM start_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS stream_count,
       count(DISTINCT game_name) FILTER (WHERE game_name <> 'Unknown') AS distinct_games
FROM named WHERE start_utc IS NOT NULL GROUP BY 1
