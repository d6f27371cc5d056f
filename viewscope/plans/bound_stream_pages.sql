-- The pages a polling run would have fetched.
WITH flags AS (
    SELECT *, coalesce(len(data), 0) AS item_count, pagination.cursor IS NOT NULL AS has_cursor,
           coalesce(len(data), 0) = 0 OR pagination.cursor IS NULL AS is_last
    FROM stream_pages
), ordered AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(bool_or(is_last) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM flags
    WINDOW w AS (PARTITION BY snapshot_ts, request_language ORDER BY page_no)
), kept AS (SELECT * FROM ordered WHERE pos <= 5 AND NOT stopped)
SELECT snapshot_ts, request_language, page_no, CAST(item_count AS INTEGER) AS item_count, has_cursor FROM kept
