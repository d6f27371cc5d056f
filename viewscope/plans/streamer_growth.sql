-- Day-over-day change in each broadcaster's peak audience.
WITH daily AS (
    SELECT user_id, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, max(viewer_count) AS peak_viewers
    FROM stream_snapshots WHERE user_id IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT *, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS prev_day,
              lag(peak_viewers) OVER (PARTITION BY user_id ORDER BY day) AS prev_peak
    FROM daily
)
SELECT user_id, day, peak_viewers, prev_day, prev_peak,
       CASE WHEN prev_peak <> 0 THEN (peak_viewers - prev_peak) / prev_peak * 100 END AS growth_pct
FROM w
