-- The text extract landing as typed raw columns.
WITH typed AS (
    SELECT extracted_at, nullif(id, '') AS id, nullif(user_id, '') AS user_id, nullif(user_login, '') AS user_login,
           nullif(user_name, '') AS user_name, nullif(regexp_replace(game_id, '\.0$', ''), '') AS game_id,
           nullif(game_name, '') AS game_name, nullif(type, '') AS type, nullif(title, '') AS title,
           CASE WHEN regexp_matches(viewer_count, '^[+-]?\d+(\.0*)?$')
                THEN TRY_CAST(regexp_extract(viewer_count, '^([+-]?\d+)', 1) AS BIGINT) END AS viewer_count,
           nullif(started_at, '') AS started_at, nullif(language, '') AS language,
           nullif(thumbnail_url, '') AS thumbnail_url, nullif(tag_ids, '') AS tag_ids,
           CASE WHEN regexp_matches(tags, '^\[\s*(?:(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\")\s*(?:,\s*(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\")\s*)*,?\s*)?\]$')
                THEN list_transform(regexp_extract_all(tags, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*\"'),
                                    lambda t: regexp_replace(t[2:-2], '\\(.)', '\1', 'g')) END AS tags,
           CASE lower(is_mature) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mature
    FROM stream_csv
)
SELECT extracted_at, id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, started_at,
       language, thumbnail_url, tag_ids, tags, is_mature FROM typed
