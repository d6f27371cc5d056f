-- Extracted broadcasts beside their broadcaster's last polled audience, at most a day old.
WITH flags AS (
    SELECT *, coalesce(len(data), 0) AS item_count, pagination.cursor IS NOT NULL AS has_cursor,
           coalesce(len(data), 0) = 0 OR pagination.cursor IS NULL AS is_last
    FROM stream_pages
), ordered AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(bool_or(is_last) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM flags
    WINDOW w AS (PARTITION BY snapshot_ts, request_language ORDER BY page_no)
), kept AS (SELECT * FROM ordered WHERE pos <= 5 AND NOT stopped), seen AS (
    SELECT snapshot_ts, id, user_id, game_id, language, started_at, viewer_count, 'flat' AS source FROM stream_snapshots
    UNION ALL
    SELECT snapshot_ts, id, user_id, game_id, language, started_at, viewer_count, 'pages'
    FROM (SELECT snapshot_ts, unnest(data, recursive := true) FROM kept)
    UNION ALL
    SELECT extracted_at, id, user_id, game_id, language, started_at,
           CASE WHEN regexp_matches(viewer_count, '^[+-]?\d+(\.0*)?$')
                THEN TRY_CAST(regexp_extract(viewer_count, '^([+-]?\d+)', 1) AS BIGINT) END, 'csv'
    FROM stream_csv
), sightings AS (
    SELECT snapshot_ts, id, nullif(user_id, '') AS user_id, CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, nullif(language, '') AS language,
           CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS started_at, viewer_count, source
    FROM seen WHERE id <> ''
), polled AS (
    SELECT user_id, snapshot_ts, max(viewer_count) AS viewers
    FROM stream_snapshots WHERE viewer_count IS NOT NULL GROUP BY user_id, snapshot_ts
), matched AS (
    SELECT s.source AS landing, s.snapshot_ts, s.id, s.user_id, s.viewer_count, p.snapshot_ts AS polled_at, p.viewers,
           p.snapshot_ts >= s.snapshot_ts - INTERVAL 24 HOURS AS recent
    FROM (SELECT * FROM sightings WHERE source <> 'flat') s
    ASOF LEFT JOIN polled p ON s.user_id = p.user_id AND s.snapshot_ts > p.snapshot_ts
)
SELECT landing, snapshot_ts, id, user_id, viewer_count, CASE WHEN recent THEN polled_at END AS last_poll,
       CASE WHEN recent THEN viewers END AS last_viewers, CASE WHEN recent THEN viewer_count - viewers END AS change
FROM matched
