-- The complete addresses in the successful responses, under their own organisation number.
SELECT response_id, fetched_at, record_no, requested,
       try_cast(organisasjonsnummer AS BIGINT) AS identifier, adresse,
       try_cast(postnummer AS BIGINT) AS postnummer, poststed, landkode, land
FROM body_records
WHERE regexp_full_match(organisasjonsnummer, ' *[0-9]{1,18} *')
  AND regexp_full_match(postnummer, ' *[0-9]{1,18} *')
  AND (adresse || poststed || landkode || land) IS NOT NULL
