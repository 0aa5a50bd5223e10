-- The nearest complete business address above each candidate that has none itself.
SELECT identifier, organisasjonsnummer AS source_unit,
       if(source_unit IS NULL, NULL, a.hops) AS hops, adresse, postnummer, poststed, landkode, land
FROM candidates JOIN ancestors a ON unit = identifier
LEFT JOIN unit_places ON organisasjonsnummer = ancestor AND kind = 'business'
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY kind NULLS LAST, a.hops) = 1
    AND source_unit IS DISTINCT FROM identifier
