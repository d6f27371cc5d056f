-- Failing-row counts per quality check over the broadcast landing.
WITH dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), cat AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_catalog WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), known AS (SELECT game_id FROM dim UNION SELECT game_id FROM cat), c AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE game_id IS NULL OR game_id = '') AS missing_game_id,
           count(*) FILTER (WHERE (CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END) IS NULL) AS bad_started_at,
           count(*) FILTER (WHERE viewer_count IS NULL) AS missing_viewer_count,
           count(*) FILTER (WHERE viewer_count < 0) AS negative_viewer_count,
           count(*) FILTER (WHERE game_name IS NULL OR game_name = '') AS missing_game_name,
           count(*) FILTER (WHERE CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END IS NOT NULL AND CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END NOT IN (SELECT game_id FROM known)) AS unmatched_game_id,
           count(*) FILTER (WHERE landed_at > snapshot_ts + INTERVAL 1 HOUR) AS late_row,
           count(*) FILTER (WHERE language IS NULL) AS missing_language,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stream_snapshots)) AS repeated_row
    FROM stream_snapshots
)
SELECT u."check", CAST(u.failing_rows AS BIGINT) AS failing_rows, c.total_rows FROM c,
LATERAL (SELECT * FROM (VALUES
    ('missing_game_id', c.missing_game_id), ('bad_started_at', c.bad_started_at),
    ('missing_viewer_count', c.missing_viewer_count), ('negative_viewer_count', c.negative_viewer_count),
    ('missing_game_name', c.missing_game_name), ('unmatched_game_id', c.unmatched_game_id),
    ('late_row', c.late_row), ('missing_language', c.missing_language), ('repeated_row', c.repeated_row)
) v("check", failing_rows)) u
