-- Each day's figures at the end of every day on which some of its rows landed.
WITH landed AS (
    SELECT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_on,
           snapshot_ts, id, viewer_count
    FROM stream_snapshots
), ends AS (SELECT DISTINCT day, landed_on AS known_on FROM landed),
known AS (
    SELECT day, known_on, snapshot_ts, id, max(viewer_count) AS viewer_count
    FROM ends JOIN landed USING (day) WHERE landed_on <= known_on GROUP BY ALL
), totals AS (
    SELECT day, known_on, count(DISTINCT id) AS broadcasts, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS total_viewers
    FROM known GROUP BY ALL
)
SELECT day, known_on, broadcasts, total_viewers,
       total_viewers / nullif(last_value(total_viewers) OVER (PARTITION BY day ORDER BY known_on
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share
FROM totals
