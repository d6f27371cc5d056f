-- Rows breaking validation rules, with the rules they break in order.
WITH r AS (
    SELECT id, snapshot_ts, landed_at, list_filter([
        CASE WHEN coalesce(id = '', true) THEN 'missing_id' END,
        CASE WHEN (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_started_at' END,
        CASE WHEN viewer_count IS NULL THEN 'missing_viewer_count' END,
        CASE WHEN coalesce(viewer_count < 0, false) THEN 'negative_viewer_count' END,
        CASE WHEN coalesce(regexp_replace(game_id, '\.0$', '') = '', true) THEN 'missing_game_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM stream_snapshots
)
SELECT id, snapshot_ts, landed_at, reasons FROM r WHERE len(reasons) > 0
