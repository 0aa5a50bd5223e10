-- The latest successful responses without records, and the records that cleaning discards.
SELECT response_id, record_no, identifier, reason, missing_fields FROM (
  SELECT response_id, coalesce(r.record_no, 0) AS record_no, identifier,
         if(r.record_no IS NULL, NULL, nullif(concat_ws(',',
           if(organisasjonsnummer IS NULL, 'organisasjonsnummer', NULL),
           if(adresse IS NULL, 'adresse', NULL), if(postnummer IS NULL, 'postnummer', NULL),
           if(poststed IS NULL, 'poststed', NULL), if(landkode IS NULL, 'landkode', NULL),
           if(land IS NULL, 'land', NULL)), '')) AS missing_fields,
         CASE WHEN header IS NULL THEN 'unreadable' WHEN r.record_no IS NULL THEN 'no_records'
              WHEN missing_fields IS NOT NULL THEN 'missing_field'
              WHEN NOT regexp_full_match(organisasjonsnummer, ' *[0-9]{1,18} *') THEN 'bad_key'
              WHEN NOT regexp_full_match(postnummer, ' *[0-9]{1,18} *') THEN 'bad_postcode'
         END AS reason
  FROM latest_lookups
  LEFT JOIN csv_documents ON source = 'body' AND id = response_id
  LEFT JOIN body_records r USING (response_id)
  WHERE status = 200
) WHERE reason IS NOT NULL
