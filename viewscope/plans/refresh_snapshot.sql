-- The published table after streaming all page snapshots: the newest one processed.
WITH flags AS (
    SELECT *, coalesce(len(data), 0) AS item_count, pagination.cursor IS NOT NULL AS has_cursor,
           coalesce(len(data), 0) = 0 OR pagination.cursor IS NULL AS is_last
    FROM stream_pages
), ordered AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(bool_or(is_last) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM flags
    WINDOW w AS (PARTITION BY snapshot_ts, request_language ORDER BY page_no)
), kept AS (SELECT * FROM ordered WHERE pos <= 5 AND NOT stopped), raw AS (
    SELECT id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, language, started_at, tags, is_mature
    FROM (SELECT unnest(data, recursive := true) FROM kept
          WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM stream_pages))
), flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM raw
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), cat AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_catalog WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), names AS (
    SELECT game_id, game_name FROM dim
    UNION ALL SELECT game_id, game_name FROM cat WHERE game_id NOT IN (SELECT game_id FROM dim)
), processed AS (
    SELECT r.id, r.user_id, r.user_login, r.user_name, CASE WHEN regexp_replace(r.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(r.game_id, '\.0$', '') END AS game_id,
           CASE WHEN f.has_names THEN coalesce(nullif(r.game_name, ''), 'Unknown')
                ELSE coalesce(n.game_name, 'Unknown') END AS game_name,
           r.type, r.title, r.viewer_count, r.language, CASE WHEN regexp_matches(r.started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(r.started_at, '(Z|[+-]\d{2}:\d{2})$') THEN r.started_at ELSE r.started_at || 'Z' END AS TIMESTAMPTZ) END AS started_at,
           r.tags, r.is_mature
    FROM raw r CROSS JOIN flag f LEFT JOIN names n ON n.game_id = CASE WHEN regexp_replace(r.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(r.game_id, '\.0$', '') END
)
SELECT id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, language,
       started_at, CAST(extract(hour FROM started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       dayname(started_at AT TIME ZONE 'UTC') AS weekday,
       coalesce(isodow(started_at AT TIME ZONE 'UTC') >= 6, false) AS is_weekend, tags, is_mature
FROM processed
