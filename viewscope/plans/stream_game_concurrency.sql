-- Per poll and game: live broadcasts and concurrent viewers, copies counted once.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, min(CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END) AS game_id
    FROM stream_snapshots GROUP BY 1, 2
)
SELECT snapshot_ts, game_id, count(*) AS live, CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS concurrent
FROM polls WHERE game_id IS NOT NULL GROUP BY 1, 2
