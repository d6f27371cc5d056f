-- Every broadcast row with a game name, decided once for the table.
WITH flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM stream_snapshots
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), cat AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_catalog WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), names AS (
    SELECT game_id, game_name FROM dim
    UNION ALL SELECT game_id, game_name FROM cat WHERE game_id NOT IN (SELECT game_id FROM dim)
)
SELECT s.id, s.snapshot_ts, CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END AS game_id,
       CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
            ELSE coalesce(n.game_name, 'Unknown') END AS game_name
FROM stream_snapshots s CROSS JOIN flag f LEFT JOIN names n ON n.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
