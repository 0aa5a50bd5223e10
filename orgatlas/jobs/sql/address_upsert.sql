-- The stored addresses after each identifier's latest definite answer.
WITH deciding AS (
  SELECT * FROM lookups WHERE status IN (200, 404, 410)
  QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY fetched_at DESC, response_id DESC) = 1
), fresh AS (
  SELECT identifier, adresse, postnummer, poststed, landkode, land
  FROM complete_addresses JOIN deciding USING (response_id, identifier)
)
SELECT *, if(identifier IN (SELECT identifier FROM stored_addresses), 'replaced', 'inserted') AS outcome
FROM fresh
UNION ALL
SELECT *, 'kept' FROM stored_addresses
WHERE identifier NOT IN (SELECT identifier FROM fresh)
  AND identifier NOT IN (SELECT identifier FROM deciding WHERE status != 200)
