-- What each saved search's organisation number matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON regexp_full_match(by_identifier, ' *[0-9]+ *') AND identifier = try_cast(by_identifier AS BIGINT)
WHERE source = 'saved'
