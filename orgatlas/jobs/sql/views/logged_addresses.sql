-- The address columns of every successful response's records as they were logged, copies included.
SELECT organisasjonsnummer, adresse, postnummer, poststed, landkode, land
FROM body_records JOIN register_responses USING (response_id)
