-- Per UTC day, active broadcasters split into first-time and returning.
WITH ud AS (
    SELECT DISTINCT user_id, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day
    FROM stream_snapshots WHERE user_id IS NOT NULL
), f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY 1)
SELECT day, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS new,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM ud JOIN f USING (user_id) GROUP BY day
