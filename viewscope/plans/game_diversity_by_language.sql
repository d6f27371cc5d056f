-- Per language: rows, distinct clean game keys and broadcasters.
SELECT language, count(*) AS stream_count, count(DISTINCT CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END) AS distinct_games,
       count(DISTINCT user_id) AS distinct_broadcasters
FROM stream_snapshots GROUP BY language
