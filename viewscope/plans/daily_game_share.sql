-- Each game's share of the day's total audience.
WITH flag AS (
    SELECT coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM stream_snapshots
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), named AS (
    SELECT CASE WHEN f.has_names THEN coalesce(nullif(s.game_name, ''), 'Unknown')
                ELSE coalesce(d.game_name, 'Unknown') END AS game_name,
           s.viewer_count, s.snapshot_ts
    FROM stream_snapshots s CROSS JOIN flag f
    LEFT JOIN dim d ON d.game_id = CASE WHEN regexp_replace(s.game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(s.game_id, '\.0$', '') END
), totals AS (
    SELECT CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE) AS day, game_name,
           CAST(coalesce(sum(viewer_count), 0) AS BIGINT) AS total_viewers
    FROM named GROUP BY 1, 2
)
SELECT day, game_name, total_viewers,
       CASE WHEN sum(total_viewers) OVER (PARTITION BY day) <> 0
            THEN total_viewers / sum(total_viewers) OVER (PARTITION BY day) END AS share
FROM totals
