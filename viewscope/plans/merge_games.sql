-- Looked-up games merged into the dimension, existing rows winning.
WITH looked AS (
    SELECT u.id, u.name, u.box_art_url FROM (SELECT unnest(data) AS u FROM game_pages)
), rows AS (
    SELECT 0 AS side, CASE WHEN regexp_replace(id, '\.0$', '') <> '' THEN regexp_replace(id, '\.0$', '') END AS game_id, name, box_art_url FROM game_dim
    UNION ALL
    SELECT 1 AS side, CASE WHEN regexp_replace(id, '\.0$', '') <> '' THEN regexp_replace(id, '\.0$', '') END AS game_id, name, box_art_url FROM looked
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY side, name, box_art_url NULLS LAST) AS rn
    FROM rows WHERE game_id IS NOT NULL
)
SELECT game_id, name AS game_name, box_art_url FROM ranked WHERE rn = 1
