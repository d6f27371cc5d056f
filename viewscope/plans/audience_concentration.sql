-- Broadcasters by falling viewer-hours, with running totals and shares of all hours.
WITH polls AS (
    SELECT snapshot_ts, id, min(user_id) AS user_id, max(viewer_count) AS viewers FROM stream_snapshots GROUP BY snapshot_ts, id
), hours AS (
    SELECT user_id, CAST(coalesce(sum(viewers), 0) * 0.25 AS DOUBLE) AS viewer_hours FROM polls GROUP BY user_id
), ordered AS (
    SELECT row_number() OVER w AS position, user_id, viewer_hours, sum(viewer_hours) OVER w AS cumulative_hours
    FROM hours WINDOW w AS (ORDER BY viewer_hours DESC, user_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, cumulative_hours / nullif(sum(viewer_hours) OVER (), 0) AS cumulative_share FROM ordered
