-- Hours and mean average of the peak and off-peak bands, two rows always.
WITH timed AS (
    SELECT viewer_count, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS start_utc FROM stream_snapshots
), hourly AS (
    SELECT CAST(extract(hour FROM start_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
           count(*) AS stream_count, avg(viewer_count) AS avg_viewers,
           CAST(sum(viewer_count) AS BIGINT) AS total_viewers,
           max(viewer_count) AS max_viewers, min(viewer_count) AS min_viewers
    FROM timed WHERE start_utc IS NOT NULL GROUP BY 1
), q AS (
    SELECT quantile_cont(avg_viewers, 0.25) AS q1, quantile_cont(avg_viewers, 0.75) AS q3 FROM hourly
), bands AS (
    SELECT h.*, CASE WHEN h.avg_viewers > q.q3 THEN 'Peak Hours'
                     WHEN h.avg_viewers < q.q1 THEN 'Off-Peak Hours'
                     ELSE 'Normal Hours' END AS category
    FROM hourly h CROSS JOIN q
), names AS (SELECT * FROM (VALUES ('Peak Hours'), ('Off-Peak Hours')) t(category))
SELECT n.category,
       coalesce(list_sort(list(b.hour_of_day) FILTER (WHERE b.hour_of_day IS NOT NULL)), CAST([] AS INTEGER[])) AS hours,
       avg(b.avg_viewers) AS mean_avg_viewers
FROM names n LEFT JOIN bands b USING (category) GROUP BY n.category
