-- What each saved search's postcode filter matches on its own.
SELECT id AS search_id, d.* FROM active_filters JOIN directory d
  ON regexp_full_match(by_postnummer, ' *[0-9]+ *') AND postnummer = try_cast(by_postnummer AS BIGINT)
WHERE source = 'saved'
