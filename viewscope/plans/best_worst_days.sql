-- Best and worst day by average within weekends and within weekdays.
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
), types AS (SELECT * FROM (VALUES ('Weekday', false), ('Weekend', true)) t(day_type, flag)),
v AS (SELECT * FROM days WHERE avg_viewers IS NOT NULL)
SELECT t.day_type,
       (SELECT weekday FROM v WHERE v.is_weekend = t.flag ORDER BY avg_viewers DESC, day_no LIMIT 1) AS best_day,
       (SELECT max(avg_viewers) FROM v WHERE v.is_weekend = t.flag) AS best_avg,
       (SELECT weekday FROM v WHERE v.is_weekend = t.flag ORDER BY avg_viewers, day_no LIMIT 1) AS worst_day,
       (SELECT min(avg_viewers) FROM v WHERE v.is_weekend = t.flag) AS worst_avg
FROM types t
