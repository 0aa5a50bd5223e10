-- The records of the feed's files, by header name.
SELECT id AS file_id, record_no,
       fields[list_position(header, 'identifier')] AS identifier_text,
       if(regexp_full_match(identifier_text, ' *[0-9]{1,18} *'), identifier_text, NULL)::BIGINT
         AS identifier,
       fields[list_position(header, 'name')] AS name,
       fields[list_position(header, 'provider')] AS provider,
       try_cast(regexp_extract(fields[list_position(header, 'registered_on')], '^\d{4}-\d\d-\d\d$')
                AS DATE) AS registered_on,
       fields[list_position(header, 'EHF_INVOICE_2_0')] AS ehf_invoice_2_0,
       fields[list_position(header, 'EHF_CREDITNOTE_2_0')] AS ehf_creditnote_2_0,
       fields[list_position(header, 'EHF_ORDER_1_0')] AS ehf_order_1_0,
       fields[list_position(header, 'merknad')] AS merknad
FROM csv_records WHERE source = 'file'
