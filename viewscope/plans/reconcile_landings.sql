-- Per poll and broadcaster: the landings that lack it, and the fields on which the others disagree.
WITH flags AS (
    SELECT *, coalesce(len(data), 0) AS item_count, pagination.cursor IS NOT NULL AS has_cursor,
           coalesce(len(data), 0) = 0 OR pagination.cursor IS NULL AS is_last
    FROM stream_pages
), ordered AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(bool_or(is_last) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM flags
    WINDOW w AS (PARTITION BY snapshot_ts, request_language ORDER BY page_no)
), kept AS (SELECT * FROM ordered WHERE pos <= 5 AND NOT stopped), seen AS (
    SELECT snapshot_ts, id, user_id, game_id, language, started_at, viewer_count, 'flat' AS source FROM stream_snapshots
    UNION ALL
    SELECT snapshot_ts, id, user_id, game_id, language, started_at, viewer_count, 'pages'
    FROM (SELECT snapshot_ts, unnest(data, recursive := true) FROM kept)
    UNION ALL
    SELECT extracted_at, id, user_id, game_id, language, started_at,
           CASE WHEN regexp_matches(viewer_count, '^[+-]?\d+(\.0*)?$')
                THEN TRY_CAST(regexp_extract(viewer_count, '^([+-]?\d+)', 1) AS BIGINT) END, 'csv'
    FROM stream_csv
), sightings AS (
    SELECT snapshot_ts, id, nullif(user_id, '') AS user_id, CASE WHEN regexp_replace(game_id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(game_id, '\.0$', '') END AS game_id, nullif(language, '') AS language,
           CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(started_at, '(Z|[+-]\d{2}:\d{2})$') THEN started_at ELSE started_at || 'Z' END AS TIMESTAMPTZ) END AS started_at, viewer_count, source
    FROM seen WHERE id <> ''
), per_landing AS (
    SELECT snapshot_ts, user_id, source, min(game_id) AS game_id,
           min(language) AS language,
           min(started_at) AS started_at,
           max(viewer_count) AS viewer_count
    FROM sightings GROUP BY snapshot_ts, user_id, source
)
SELECT snapshot_ts, user_id, list_filter(['csv', 'flat', 'pages'], lambda x: NOT list_contains(list(source), x)) AS missing_from,
       list_filter([CASE WHEN count(DISTINCT coalesce(CAST(game_id AS VARCHAR), '<null>')) > 1 THEN 'game_id' END,
           CASE WHEN count(DISTINCT coalesce(CAST(language AS VARCHAR), '<null>')) > 1 THEN 'language' END,
           CASE WHEN count(DISTINCT coalesce(CAST(started_at AS VARCHAR), '<null>')) > 1 THEN 'started_at' END,
           CASE WHEN count(DISTINCT coalesce(CAST(viewer_count AS VARCHAR), '<null>')) > 1 THEN 'viewer_count' END],
           lambda x: x IS NOT NULL) AS differing
FROM per_landing GROUP BY snapshot_ts, user_id
