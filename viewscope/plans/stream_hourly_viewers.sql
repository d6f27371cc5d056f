-- Hourly audience totals by poll time, late rows dropped.
SELECT time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, snapshot_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS stream_count, CAST(sum(viewer_count) AS BIGINT) AS total_viewers, count(DISTINCT id) AS broadcasts
FROM stream_snapshots WHERE landed_at <= snapshot_ts + INTERVAL 2 HOUR GROUP BY 1, 2
