-- Keys neither the dimension nor the catalog knows, with their weight.
WITH dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), cat AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_catalog WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, count(*) AS stream_count, count(DISTINCT id) AS broadcasts,
       CAST(sum(viewer_count) AS BIGINT) AS total_viewers
FROM stream_snapshots
WHERE CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END IS NOT NULL AND CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END NOT IN (SELECT game_id FROM dim)
  AND CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END NOT IN (SELECT game_id FROM cat)
GROUP BY 1
