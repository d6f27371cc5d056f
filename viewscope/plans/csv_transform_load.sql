-- Processed extract rows, game names decided per extract run.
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
), runs AS (
    SELECT extracted_at, coalesce(bool_or(length(game_name) > 0), false) AS has_names FROM typed GROUP BY 1
), dim AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_dim WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), cat AS (
    SELECT CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END AS game_id, min(name) AS game_name
    FROM game_catalog WHERE CASE WHEN regexp_replace(id, '\.0$', '') NOT IN ('', 'nan') THEN regexp_replace(id, '\.0$', '') END IS NOT NULL GROUP BY 1
), names AS (
    SELECT game_id, game_name FROM dim
    UNION ALL SELECT game_id, game_name FROM cat WHERE game_id NOT IN (SELECT game_id FROM dim)
), processed AS (
    SELECT t.extracted_at, t.id, t.user_id, t.user_login, t.user_name, t.game_id,
           CASE WHEN r.has_names THEN coalesce(t.game_name, 'Unknown') ELSE coalesce(n.game_name, 'Unknown') END AS game_name,
           t.type, t.title, t.viewer_count, t.language, CASE WHEN regexp_matches(t.started_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(t.started_at, '(Z|[+-]\d{2}:\d{2})$') THEN t.started_at ELSE t.started_at || 'Z' END AS TIMESTAMPTZ) END AS started_at, t.tags, t.is_mature
    FROM typed t JOIN runs r USING (extracted_at) LEFT JOIN names n ON n.game_id = t.game_id
)
SELECT extracted_at, id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, language,
       started_at, CAST(extract(hour FROM started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       dayname(started_at AT TIME ZONE 'UTC') AS weekday,
       coalesce(isodow(started_at AT TIME ZONE 'UTC') >= 6, false) AS is_weekend, tags, is_mature
FROM processed
