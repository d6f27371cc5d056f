-- Per poll: live broadcasts and concurrent viewers, copies counted once.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, count(*) AS copies
    FROM stream_snapshots GROUP BY 1, 2
)
SELECT snapshot_ts, count(*) AS live, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS concurrent
FROM polls GROUP BY 1
