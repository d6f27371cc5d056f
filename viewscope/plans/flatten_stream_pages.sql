-- Every landed stream page flattened to one row per element.
SELECT snapshot_ts, request_language, page_no, id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, language, started_at, tags, is_mature
FROM (SELECT snapshot_ts, request_language, page_no, unnest(data, recursive := true) FROM stream_pages)
