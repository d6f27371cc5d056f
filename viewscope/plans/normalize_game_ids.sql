-- Each raw game key form, its clean key and its row count.
SELECT game_id AS raw_game_id, CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, count(*) AS rows FROM stream_snapshots GROUP BY game_id
