-- The key and the five address columns of every successful response's records.
SELECT organisasjonsnummer, COLUMNS(* EXCLUDE (organisasjonsnummer)) AS 'forretningsadresse_\0'
FROM logged_addresses
