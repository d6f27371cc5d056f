-- One row per broadcast per poll with the largest audience and copy count.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, count(*) AS copies
    FROM stream_snapshots GROUP BY 1, 2
)
SELECT snapshot_ts, id, viewer_count, copies FROM polls
