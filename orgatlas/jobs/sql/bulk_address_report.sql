-- The candidates that have a complete business address in the bulk extract.
SELECT identifier, name, adresse, postnummer, poststed, landkode, land
FROM candidates JOIN unit_places ON identifier = organisasjonsnummer AND kind = 'business'
