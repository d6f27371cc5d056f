-- Late landed rows with their lateness in whole seconds.
SELECT id, snapshot_ts, landed_at, viewer_count,
       CAST(floor(epoch_us(landed_at) / 1000000.0 - epoch_us(snapshot_ts) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM stream_snapshots WHERE landed_at > snapshot_ts + INTERVAL 2 HOUR
