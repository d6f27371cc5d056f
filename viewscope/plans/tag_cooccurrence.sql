-- Pairs of tags on the same row, with how many broadcasts carry both.
WITH t AS (
    SELECT id, viewer_count, list_distinct(list_filter(tags, lambda x: x IS NOT NULL AND length(x) > 0)) AS tags
    FROM stream_snapshots
), rows AS (SELECT row_number() OVER () AS rid, id, tags FROM t),
x AS (SELECT rid, id, unnest(tags) AS tag FROM rows)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.id) AS broadcasts
FROM x a JOIN x b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
