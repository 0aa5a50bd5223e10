-- Each notice of a lacking capability with the first lookup in the next 24 hours.
SELECT change_id, c.identifier, changed_at, response_id, fetched_at, status
FROM changes c LEFT JOIN lookups l
  ON c.identifier = l.identifier AND fetched_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOURS
WHERE lacking
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY fetched_at, response_id) = 1
