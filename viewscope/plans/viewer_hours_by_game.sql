-- Estimated hours watched per clean game key.
WITH polls AS (
    SELECT snapshot_ts, id, max(viewer_count) AS viewer_count, min(CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END) AS game_id
    FROM stream_snapshots WHERE id IS NOT NULL GROUP BY 1, 2
)
SELECT game_id, sum(viewer_count) * 0.25 AS viewer_hours, count(DISTINCT id) AS broadcasts, count(*) AS polls
FROM polls WHERE game_id IS NOT NULL GROUP BY game_id
