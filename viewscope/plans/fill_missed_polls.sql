-- Each broadcast's audience poll by poll, on a straight line where polls missed it.
WITH points AS (
    SELECT id, epoch_us(snapshot_ts) AS us, max(viewer_count) AS v
    FROM stream_snapshots GROUP BY id, snapshot_ts HAVING max(viewer_count) IS NOT NULL
), pairs AS (
    SELECT *, lead(us) OVER w AS next_us, lead(v) OVER w AS next_v FROM points WINDOW w AS (PARTITION BY id ORDER BY us)
)
SELECT id, to_timestamp(us / 1000000) AS snapshot_ts, CAST(v AS DOUBLE) AS viewers, false AS estimated FROM pairs
UNION ALL
SELECT id, to_timestamp(t / 1000000), v + (next_v - v) * ((t - us) / (next_us - us)), true
FROM (SELECT *, unnest(range(us + 900000000, next_us, 900000000)) AS t FROM pairs WHERE next_us IS NOT NULL)
