-- What each saved search's street pattern matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON translate(adresse, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE by_adresse
WHERE source = 'saved'
