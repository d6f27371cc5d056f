-- Broadcast rows whose language is in the list; no list keeps every row.
SELECT * FROM stream_snapshots
