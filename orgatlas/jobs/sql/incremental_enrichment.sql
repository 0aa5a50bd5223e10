-- The stored addresses plus those found for candidates that had none, with their owners' names.
SELECT identifier, name, adresse, postnummer, poststed, landkode, land, appended
FROM stored_participants JOIN (
  SELECT *, false AS appended FROM stored_addresses
  UNION ALL
  SELECT * EXCLUDE (requested), true FROM looked_up_addresses
  WHERE requested NOT IN (SELECT identifier FROM stored_addresses)
    AND identifier NOT IN (SELECT identifier FROM stored_addresses)
) USING (identifier)
