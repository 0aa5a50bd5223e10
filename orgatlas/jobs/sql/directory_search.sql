-- The rows that each saved search matches.
SELECT id AS search_id, * EXCLUDE (source, id) FROM search_matches WHERE source = 'saved'
