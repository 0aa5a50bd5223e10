-- What each saved search's country code pattern matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON translate(landkode, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE by_landkode
WHERE source = 'saved'
