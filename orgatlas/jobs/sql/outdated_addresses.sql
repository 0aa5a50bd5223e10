-- Stored addresses that differ from the unit's complete business address.
SELECT identifier,
       CASE WHEN s.landkode != u.landkode THEN 'country'
            WHEN s.postnummer != u.postnummer THEN 'postcode'
            WHEN regexp_extract_all(lower(s.adresse), '[^ \t\r\n]+')
              != regexp_extract_all(lower(u.adresse), '[^ \t\r\n]+') THEN 'street' END AS difference,
       s.* EXCLUDE (identifier),
       u.adresse AS current_adresse, u.postnummer AS current_postnummer,
       u.poststed AS current_poststed, u.landkode AS current_landkode, u.land AS current_land
FROM stored_addresses s JOIN unit_places u ON identifier = organisasjonsnummer AND kind = 'business'
WHERE difference IS NOT NULL
