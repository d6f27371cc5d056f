-- All processed broadcast rows with their poll time.
WITH snap AS (SELECT * FROM stream_snapshots), flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM snap
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), processed AS (
    SELECT s.snapshot_ts, s.id, s.user_id, s.user_login, s.user_name, CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END AS game_id,
           CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
                ELSE coalesce(d.game_name, 'Unknown') END AS game_name,
           s.type, s.title, s.viewer_count, s.language, s.broadcaster_language,
           CASE WHEN regexp_matches(s.started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(s.started_at, '(Z|[+-]\d{2}:\d{2})$') THEN s.started_at ELSE s.started_at || 'Z' END AS TIMESTAMPTZ) END AS started_at, s.tags, s.is_mature
    FROM snap s CROSS JOIN flag f LEFT JOIN dim d ON d.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
)
SELECT snapshot_ts, id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, language,
       started_at, CAST(extract(hour FROM started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       dayname(started_at AT TIME ZONE 'UTC') AS weekday,
       coalesce(isodow(started_at AT TIME ZONE 'UTC') >= 6, false) AS is_weekend, tags, is_mature
FROM processed
