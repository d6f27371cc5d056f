-- Weekend lift over weekdays in percent, with a label.
WITH timed AS (
    SELECT viewer_count, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS start_utc FROM stream_snapshots
), daily AS (
    SELECT CAST(isodow(start_utc AT TIME ZONE 'UTC') AS INTEGER) AS day_no,
           count(*) AS stream_count, avg(viewer_count) AS avg_viewers,
           CAST(sum(viewer_count) AS BIGINT) AS total_viewers,
           max(viewer_count) AS max_viewers, min(viewer_count) AS min_viewers
    FROM timed WHERE start_utc IS NOT NULL GROUP BY 1
), days AS (
    SELECT d.*, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_no] AS weekday,
           day_no >= 6 AS is_weekend
    FROM daily d
), m AS (
    SELECT avg(avg_viewers) FILTER (WHERE is_weekend) AS weekend_avg,
           avg(avg_viewers) FILTER (WHERE NOT is_weekend) AS weekday_avg FROM days
), l AS (
    SELECT weekend_avg, weekday_avg,
           CASE WHEN weekday_avg <> 0 THEN (weekend_avg - weekday_avg) / weekday_avg * 100 END AS lift_pct FROM m
)
SELECT weekend_avg, weekday_avg, lift_pct,
       CASE WHEN lift_pct IS NOT NULL THEN format('{:+.1f}', lift_pct) || '%' END AS lift_label FROM l
