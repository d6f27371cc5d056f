-- Rows, broadcasts and audience per tag.
WITH t AS (
    SELECT id, viewer_count, list_distinct(list_filter(tags, lambda x: x IS NOT NULL AND length(x) > 0)) AS tags
    FROM stream_snapshots
), e AS (SELECT id, viewer_count, unnest(tags) AS tag FROM t)
SELECT tag, count(*) AS stream_count, count(DISTINCT id) AS broadcasts, CAST(sum(viewer_count) AS BIGINT) AS total_viewers
FROM e GROUP BY tag
