-- Weekday and weekend: mean of daily averages, summed audience and rows.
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
), types AS (SELECT * FROM (VALUES ('Weekday', false), ('Weekend', true)) t(day_type, flag))
SELECT t.day_type, avg(d.avg_viewers) AS mean_daily_avg,
       CAST(coalesce(sum(d.total_viewers), 0) AS BIGINT) AS total_viewers,
       CAST(coalesce(sum(d.stream_count), 0) AS BIGINT) AS stream_count
FROM types t LEFT JOIN days d ON d.is_weekend = t.flag GROUP BY t.day_type
