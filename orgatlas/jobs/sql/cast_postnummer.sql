-- Each record's postcode as it was written and as a number.
SELECT organisasjonsnummer AS identifier, postnummer AS postnummer_text,
       if(regexp_full_match(postnummer, ' *[0-9]{1,18} *'), postnummer, NULL)::BIGINT AS postnummer
FROM logged_addresses
