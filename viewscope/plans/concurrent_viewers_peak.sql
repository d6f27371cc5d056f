-- Per UTC day, the poll with the most concurrent viewers.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, count(*) AS copies
    FROM stream_snapshots GROUP BY 1, 2
), totals AS (
    SELECT snapshot_ts, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS concurrent, count(*) AS live
    FROM polls GROUP BY 1
), ranked AS (
    SELECT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, snapshot_ts, concurrent, live,
           row_number() OVER (PARTITION BY CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY concurrent DESC, snapshot_ts) AS rn
    FROM totals
)
SELECT day, snapshot_ts, concurrent, live FROM ranked WHERE rn = 1
