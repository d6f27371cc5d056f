-- Live broadcasts with the number of others within five percent of their own audience at that poll.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count FROM stream_snapshots GROUP BY snapshot_ts, id
), sizes AS (
    SELECT snapshot_ts, viewer_count, count(*) AS n FROM polls WHERE viewer_count IS NOT NULL GROUP BY snapshot_ts, viewer_count
), within AS (
    SELECT a.snapshot_ts, a.viewer_count, sum(b.n) AS n
    FROM sizes a JOIN sizes b ON a.snapshot_ts = b.snapshot_ts AND 20 * abs(a.viewer_count - b.viewer_count) <= a.viewer_count
    GROUP BY a.snapshot_ts, a.viewer_count
)
SELECT p.snapshot_ts, p.id, p.viewer_count, CAST(w.n - 1 AS BIGINT) AS rivals FROM polls p JOIN within w USING (snapshot_ts, viewer_count)
