-- Per day, the five named games whose audience grew most since the day before.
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
), named_totals AS (SELECT * FROM totals WHERE game_name <> 'Unknown'), inc AS (
    SELECT t.day, t.game_name, t.total_viewers, CAST(coalesce(p.total_viewers, 0) AS BIGINT) AS prev_total,
           t.total_viewers - coalesce(p.total_viewers, 0) AS increase
    FROM named_totals t LEFT JOIN named_totals p ON p.game_name = t.game_name AND p.day = t.day - 1
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY increase DESC, game_name) AS INTEGER) AS rank FROM inc
)
SELECT day, rank, game_name, total_viewers, prev_total, increase FROM ranked WHERE rank <= 5
