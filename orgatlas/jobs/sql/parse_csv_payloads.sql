-- The organisations that the logged bodies describe, whatever their status.
SELECT response_id, status, record_no,
       fields[list_position(header, 'organisasjonsnummer')] AS organisasjonsnummer,
       fields[list_position(header, 'navn')] AS navn
FROM csv_records JOIN register_responses ON source = 'body' AND id = response_id
