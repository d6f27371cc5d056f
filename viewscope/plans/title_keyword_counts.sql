-- Words of lower-cased titles: rows holding each word and distinct broadcasts.
WITH w AS (
    SELECT id, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'))) AS word
    FROM stream_snapshots WHERE title IS NOT NULL
)
SELECT word, count(*) AS stream_count, count(DISTINCT id) AS broadcasts FROM w GROUP BY word
