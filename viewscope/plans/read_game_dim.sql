-- The games dimension, one clean row per key with the smallest name.
WITH dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
)
SELECT game_id, game_name FROM dim
