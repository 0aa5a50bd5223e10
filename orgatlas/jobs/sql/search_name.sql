-- What each saved search's name pattern matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE by_name
WHERE source = 'saved'
