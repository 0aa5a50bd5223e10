-- The directory after a full refresh from the feed.
SELECT identifier, name, adresse, postnummer, poststed, landkode, land
FROM first_lines JOIN refreshed_addresses USING (identifier)
