-- The answer to each accepted request by organisation number.
SELECT id AS request_id, m.identifier IS NOT NULL AS found,
       try_cast(by_identifier AS BIGINT) AS identifier, name, adresse, postnummer, poststed, landkode, land
FROM active_filters LEFT JOIN search_matches m USING (source, id)
WHERE source = 'logged' AND by_identifier IS NOT NULL AND NOT rejected
