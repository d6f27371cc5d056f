-- Each hour of the last polled week and the next one: the median of the same hour on the days before.
WITH counts AS (
    SELECT CAST(floor(epoch(snapshot_ts) / 3600) AS BIGINT) AS hour_no, count(DISTINCT (snapshot_ts, id)) AS n
    FROM stream_snapshots WHERE id IS NOT NULL GROUP BY 1
), span AS (
    SELECT min(hour_no) // 24 * 24 AS first, max(hour_no) // 24 * 24 + 24 AS next FROM counts HAVING count(*) > 0
), hours AS (
    SELECT *, unnest(range(least(first, next - 168), next + 168)) AS hour_no FROM span
), series AS (
    SELECT h.*, CASE WHEN h.hour_no < next THEN coalesce(n, 0) END AS actual FROM hours h LEFT JOIN counts c ON c.hour_no = h.hour_no
), usual AS (
    SELECT hour_no % 24 AS hour_of_day, median(actual) FILTER (hour_no < next - 168) AS before,
           median(actual) FILTER (hour_no >= first) AS overall
    FROM series GROUP BY 1
)
SELECT to_timestamp(hour_no * 3600) AS hour_start, actual, CASE WHEN hour_no < next THEN before ELSE overall END AS forecast
FROM series JOIN usual ON hour_of_day = hour_no % 24 WHERE hour_no >= next - 168
