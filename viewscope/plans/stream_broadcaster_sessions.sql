-- Broadcaster sessions: runs of polls with no gap of 45 minutes or more.
WITH p AS (
    SELECT user_id, snapshot_ts, max(viewer_count) AS peak FROM stream_snapshots
    WHERE landed_at <= snapshot_ts + INTERVAL 2 HOUR AND user_id IS NOT NULL GROUP BY 1, 2
), g AS (
    SELECT *, CASE WHEN lag(snapshot_ts) OVER (PARTITION BY user_id ORDER BY snapshot_ts) IS NULL
                     OR snapshot_ts - lag(snapshot_ts) OVER (PARTITION BY user_id ORDER BY snapshot_ts) >= INTERVAL 45 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM p
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY snapshot_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(snapshot_ts) AS session_start, max(snapshot_ts) AS session_end, count(*) AS polls,
       max(peak) AS peak_viewers
FROM s GROUP BY user_id, sid
