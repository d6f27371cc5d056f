-- Broadcasts appearing, disappearing and staying between consecutive polls.
WITH polls AS (
    SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_snapshot_ts
    FROM (SELECT DISTINCT snapshot_ts FROM stream_snapshots)
), ids AS (SELECT DISTINCT snapshot_ts, id FROM stream_snapshots WHERE id IS NOT NULL)
SELECT p.snapshot_ts, p.prev_snapshot_ts,
       (SELECT count(*) FROM ids c WHERE c.snapshot_ts = p.snapshot_ts) AS live,
       (SELECT count(*) FROM ids c WHERE c.snapshot_ts = p.snapshot_ts
          AND c.id NOT IN (SELECT id FROM ids b WHERE b.snapshot_ts = p.prev_snapshot_ts)) AS appeared,
       (SELECT count(*) FROM ids b WHERE b.snapshot_ts = p.prev_snapshot_ts
          AND b.id NOT IN (SELECT id FROM ids c WHERE c.snapshot_ts = p.snapshot_ts)) AS disappeared,
       (SELECT count(*) FROM ids c WHERE c.snapshot_ts = p.snapshot_ts
          AND c.id IN (SELECT id FROM ids b WHERE b.snapshot_ts = p.prev_snapshot_ts)) AS stayed
FROM polls p WHERE p.prev_snapshot_ts IS NOT NULL
