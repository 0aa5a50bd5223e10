-- The complete addresses in every identifier's latest response.
SELECT identifier, adresse, postnummer, poststed, landkode, land FROM complete_addresses
WHERE response_id IN (SELECT response_id FROM latest_lookups)
