-- Base audience measures per exact game name, 'Unknown' left out.
WITH flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM stream_snapshots
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), named AS (
    SELECT CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
                ELSE coalesce(d.game_name, 'Unknown') END AS game_name,
           s.viewer_count
    FROM stream_snapshots s CROSS JOIN flag f
    LEFT JOIN dim d ON d.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
)
SELECT game_name, count(*) AS stream_count, avg(viewer_count) AS avg_viewers,
       CAST(sum(viewer_count) AS BIGINT) AS total_viewers, max(viewer_count) AS max_viewers
FROM named WHERE game_name <> 'Unknown' GROUP BY game_name
