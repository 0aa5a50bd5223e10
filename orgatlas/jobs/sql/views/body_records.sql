-- The records of the successful responses, as text.
SELECT response_id, fetched_at, record_no, identifier AS requested,
       fields[list_position(header, 'organisasjonsnummer')] AS organisasjonsnummer,
       fields[list_position(header, 'navn')] AS navn,
       fields[list_position(header, 'organisasjonsform')] AS organisasjonsform,
       fields[list_position(header, 'naeringskode')] AS naeringskode,
       fields[list_position(header, 'antall_ansatte')] AS antall_ansatte,
       fields[list_position(header, 'stiftelsesdato')] AS stiftelsesdato,
       fields[list_position(header, 'konkurs')] AS konkurs,
       fields[list_position(header, 'forretningsadresse.adresse')] AS adresse,
       fields[list_position(header, 'forretningsadresse.postnummer')] AS postnummer,
       fields[list_position(header, 'forretningsadresse.poststed')] AS poststed,
       fields[list_position(header, 'forretningsadresse.landkode')] AS landkode,
       fields[list_position(header, 'forretningsadresse.land')] AS land
FROM csv_records JOIN lookups ON source = 'body' AND id = response_id
WHERE status = 200
