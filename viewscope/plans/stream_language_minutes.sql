-- Viewer-minutes per hour and language over rows that landed within two hours of their poll.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, min(language) AS language
    FROM stream_snapshots WHERE landed_at <= snapshot_ts + INTERVAL 2 HOUR GROUP BY 1, 2
)
SELECT date_trunc('hour', snapshot_ts) AS window_start, date_trunc('hour', snapshot_ts) + INTERVAL 1 HOUR AS window_end,
       language, CAST(15 * coalesce(sum(viewer_count), 0) AS BIGINT) AS viewer_minutes
FROM polls GROUP BY 1, 2, 3
