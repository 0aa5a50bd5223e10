-- What each saved search's country pattern matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON translate(land, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE by_land
WHERE source = 'saved'
