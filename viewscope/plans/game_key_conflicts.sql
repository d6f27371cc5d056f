-- Keys with several names and names with several keys.
WITH rows AS (
    SELECT DISTINCT CASE WHEN regexp_replace(id, '\.0$', '') <> '' THEN regexp_replace(id, '\.0$', '') END AS game_id, name FROM (
        SELECT id, name FROM game_dim UNION ALL SELECT id, name FROM game_catalog)
    WHERE CASE WHEN regexp_replace(id, '\.0$', '') <> '' THEN regexp_replace(id, '\.0$', '') END IS NOT NULL
)
SELECT 'id' AS kind, game_id AS value, list_sort(list(name)) AS members FROM rows GROUP BY game_id HAVING count(*) >= 2
UNION ALL
SELECT 'name' AS kind, name AS value, list_sort(list(game_id)) AS members FROM rows GROUP BY name HAVING count(*) >= 2
