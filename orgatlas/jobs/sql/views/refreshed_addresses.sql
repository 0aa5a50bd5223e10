-- The address table after a full refresh from the feed.
SELECT identifier, adresse, postnummer, poststed, landkode, land FROM complete_addresses
WHERE response_id IN (SELECT response_id FROM latest_lookups JOIN candidates USING (identifier))
