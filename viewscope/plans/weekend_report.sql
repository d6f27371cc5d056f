-- Monday to Sunday with day type; days without rows have null measures.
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
), spine AS (
    SELECT CAST(d AS INTEGER) AS day_no,
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][d] AS weekday
    FROM range(1, 8) t(d)
)
SELECT s.day_no, s.weekday,
       CASE WHEN d.day_no IS NULL THEN NULL WHEN s.day_no >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       d.stream_count, d.avg_viewers, d.total_viewers, d.max_viewers, d.min_viewers
FROM spine s LEFT JOIN daily d USING (day_no)
