-- The most recent state of each broadcast.
WITH ranked AS (
    SELECT id, snapshot_ts, viewer_count, user_id, game_id, title,
           row_number() OVER (PARTITION BY id ORDER BY snapshot_ts DESC, landed_at DESC, viewer_count DESC NULLS LAST,
                                                    user_id DESC NULLS LAST, game_id DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM stream_snapshots WHERE id IS NOT NULL
)
SELECT id, snapshot_ts, viewer_count, user_id, game_id, title FROM ranked WHERE rn = 1
