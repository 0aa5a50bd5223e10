-- The marked participants with each of their addresses.
SELECT identifier, name, adresse, postnummer, poststed, landkode, land
FROM stored_participants JOIN stored_addresses USING (identifier) WHERE sanitized = 'yes'
