-- History merged from the streamed landing, the latest landing winning.
WITH ranked AS (
    SELECT snapshot_ts, id, landed_at, viewer_count, game_id,
           row_number() OVER (PARTITION BY snapshot_ts, id
                              ORDER BY landed_at DESC, viewer_count DESC NULLS LAST, game_id DESC NULLS LAST) AS rn
    FROM stream_snapshots
)
SELECT snapshot_ts, id, landed_at, viewer_count, game_id FROM ranked WHERE rn = 1
