-- The complete addresses in the stored candidates' latest responses.
SELECT requested, identifier, adresse, postnummer, poststed, landkode, land FROM complete_addresses
WHERE response_id IN (
  SELECT response_id FROM latest_lookups JOIN stored_candidates USING (identifier)
)
