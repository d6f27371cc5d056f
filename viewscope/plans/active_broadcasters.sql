-- Distinct broadcasters per game in the week up to each day, the week before, and both.
WITH seen AS (
    SELECT DISTINCT CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM stream_snapshots
), days AS (SELECT DISTINCT game_id, day FROM seen WHERE game_id IS NOT NULL), people AS (
    SELECT d.game_id, d.day, s.user_id, bool_or(d.day - s.day < 7) AS now, bool_or(d.day - s.day >= 7) AS before
    FROM days d JOIN seen s ON s.game_id = d.game_id AND d.day - s.day BETWEEN 0 AND 13 GROUP BY d.game_id, d.day, s.user_id
)
SELECT game_id, day, count(*) FILTER (now) AS this_week, count(*) FILTER (before) AS week_before, count(*) FILTER (now AND before) AS returning
FROM people GROUP BY game_id, day
