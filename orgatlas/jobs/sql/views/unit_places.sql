-- The complete business and postal addresses in the bulk extract.
SELECT organisasjonsnummer, kind, a.adresse, try_cast(a.postnummer AS BIGINT) AS postnummer,
       a.poststed, a.landkode, a.land
FROM (
  SELECT organisasjonsnummer, 'business' AS kind, forretningsadresse AS a FROM register_units
  UNION ALL
  SELECT organisasjonsnummer, 'postal', postadresse FROM register_units
) JOIN missing ON true
WHERE regexp_full_match(a.postnummer, ' *[0-9]{1,18} *')
  AND (a.adresse || a.poststed || a.landkode || a.land) IS NOT NULL
  AND NOT list_has_any(tokens, [a.adresse, a.poststed, a.landkode, a.land])
