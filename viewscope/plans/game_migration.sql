-- Moves between the games of each broadcaster's successive broadcasts.
WITH broadcasts AS (
    SELECT user_id, id, min(snapshot_ts) AS start, min(CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END) AS game_id
    FROM stream_snapshots WHERE user_id IS NOT NULL GROUP BY 1, 2
), moves AS (
    SELECT user_id, game_id AS from_game_id, lead(game_id) OVER (PARTITION BY user_id ORDER BY start, id) AS to_game_id
    FROM broadcasts WHERE game_id IS NOT NULL
)
SELECT from_game_id, to_game_id, count(*) AS moves, count(DISTINCT user_id) AS broadcasters,
       count(*) / sum(count(*)) OVER (PARTITION BY from_game_id) AS share
FROM moves WHERE to_game_id IS NOT NULL GROUP BY 1, 2
