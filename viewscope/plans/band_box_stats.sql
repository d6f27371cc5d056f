-- Box-plot statistics of hourly averages within each band.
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
), v AS (SELECT category, avg_viewers AS x FROM bands WHERE avg_viewers IS NOT NULL), bq AS (
    SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY 1
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM bq)
SELECT f.category, f.q1, f.median, f.q3,
       least((SELECT min(x) FROM v WHERE v.category = f.category AND x >= f.lf), f.q1) AS lower_whisker,
       greatest((SELECT max(x) FROM v WHERE v.category = f.category AND x <= f.hf), f.q3) AS upper_whisker,
       coalesce((SELECT list_sort(list(x)) FROM v WHERE v.category = f.category AND (x < f.lf OR x > f.hf)),
                CAST([] AS DOUBLE[])) AS outliers
FROM f
