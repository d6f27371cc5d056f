-- Audience per game over one-hour windows sliding every fifteen minutes.
WITH r AS (
    SELECT snapshot_ts, CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, viewer_count FROM stream_snapshots WHERE landed_at <= snapshot_ts + INTERVAL 2 HOUR
), w AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, snapshot_ts) - k * INTERVAL 15 MINUTE AS window_start, game_id, viewer_count
    FROM r, range(0, 4) t(k) WHERE game_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, game_id, count(*) AS stream_count,
       CAST(sum(viewer_count) AS BIGINT) AS total_viewers
FROM w GROUP BY 1, 2, 3
