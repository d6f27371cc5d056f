-- The hundred broadcasters with the highest peak audience.
WITH u AS (
    SELECT user_id, max(viewer_count) AS peak_viewers, count(DISTINCT id) AS broadcasts, min(user_login) AS user_login
    FROM stream_snapshots WHERE user_id IS NOT NULL GROUP BY 1 HAVING max(viewer_count) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY peak_viewers DESC, user_id) AS INTEGER) AS rank, user_id, user_login,
       peak_viewers, broadcasts
FROM u ORDER BY peak_viewers DESC, user_id LIMIT 100
