-- Polls where a broadcast's audience jumped at least fivefold.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, count(*) AS copies
    FROM stream_snapshots GROUP BY 1, 2
), w AS (
    SELECT id, snapshot_ts, viewer_count, lag(viewer_count) OVER (PARTITION BY id ORDER BY snapshot_ts) AS prev_count
    FROM polls WHERE viewer_count IS NOT NULL
)
SELECT id, snapshot_ts, prev_count, viewer_count FROM w WHERE prev_count >= 10 AND viewer_count >= 5 * prev_count
