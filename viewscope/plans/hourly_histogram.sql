-- Twenty equal-width bins of the hourly averages, empty bins included.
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
), v AS (SELECT avg_viewers AS x FROM hourly WHERE avg_viewers IS NOT NULL), b AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v HAVING count(*) > 0
), edges AS (
    SELECT CAST(k AS INTEGER) AS bin,
           CASE WHEN k = 1 THEN lo ELSE lo + (k - 1) * ((hi - lo) / 20.0) END AS bin_low,
           CASE WHEN k = 20 THEN hi ELSE lo + k * ((hi - lo) / 20.0) END AS bin_high
    FROM b, range(1, 21) t(k)
)
SELECT e.bin, e.bin_low, e.bin_high,
       (SELECT count(*) FROM v WHERE x >= e.bin_low AND (x < e.bin_high OR (e.bin = 20 AND x <= e.bin_high))) AS hours
FROM edges e
