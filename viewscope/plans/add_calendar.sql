-- Every broadcast row with its UTC start instant, hour, weekday and weekend flag.
WITH t AS (SELECT id, snapshot_ts, started_at, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS start_utc FROM stream_snapshots)
SELECT id, snapshot_ts, started_at, start_utc,
       CAST(extract(hour FROM start_utc AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       dayname(start_utc AT TIME ZONE 'UTC') AS weekday,
       coalesce(isodow(start_utc AT TIME ZONE 'UTC') >= 6, false) AS is_weekend
FROM t
