-- Per game and UTC day, the poll with the most concurrent viewers of that game.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, min(CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END) AS game_id
    FROM stream_snapshots WHERE id IS NOT NULL GROUP BY 1, 2
), per_poll AS (
    SELECT game_id, snapshot_ts, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS concurrent, count(*) AS live
    FROM polls WHERE game_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           row_number() OVER (PARTITION BY game_id, CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE)
                              ORDER BY concurrent DESC, snapshot_ts) AS rn
    FROM per_poll
)
SELECT game_id, day, snapshot_ts, concurrent, live FROM ranked WHERE rn = 1
