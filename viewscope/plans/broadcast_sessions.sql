-- Lifetime summary per broadcast over its deduplicated polls.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, count(*) AS copies
    FROM stream_snapshots GROUP BY 1, 2
)
SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(DISTINCT snapshot_ts) AS polls,
       max(viewer_count) AS peak_viewers, avg(viewer_count) AS avg_viewers
FROM polls GROUP BY id
