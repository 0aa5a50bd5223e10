-- What each saved search matches with all its filters together, without any, everything.
SELECT id AS search_id, * EXCLUDE (source, id) FROM search_matches WHERE source = 'saved'
