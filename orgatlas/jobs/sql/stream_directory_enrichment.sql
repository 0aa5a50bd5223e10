-- Each stored candidate's own addresses in its latest response that has any.
SELECT identifier, name, adresse, postnummer, poststed, landkode, land, response_id, record_no
FROM stored_candidates JOIN complete_addresses USING (identifier) WHERE identifier = requested
QUALIFY rank() OVER (PARTITION BY identifier ORDER BY fetched_at DESC, response_id DESC) = 1
