-- Landed game lookups flattened to one row per game.
SELECT batch_no, id, name, box_art_url FROM (SELECT batch_no, unnest(data, recursive := true) FROM game_pages)
