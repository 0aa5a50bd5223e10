-- What each saved search's town pattern matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON translate(poststed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE by_poststed
WHERE source = 'saved'
