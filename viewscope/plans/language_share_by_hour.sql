-- Per UTC start hour, each language's share of rows and of audience.
WITH t AS (SELECT language, viewer_count, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS s FROM stream_snapshots), c AS (
    SELECT CAST(extract(hour FROM s AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, language,
           count(*) AS stream_count, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS total_viewers
    FROM t WHERE s IS NOT NULL GROUP BY 1, 2
)
SELECT hour_of_day, language, stream_count, total_viewers,
       stream_count / sum(stream_count) OVER (PARTITION BY hour_of_day) AS row_share,
       CASE WHEN sum(total_viewers) OVER (PARTITION BY hour_of_day) <> 0
            THEN total_viewers / sum(total_viewers) OVER (PARTITION BY hour_of_day) END AS viewer_share
FROM c
