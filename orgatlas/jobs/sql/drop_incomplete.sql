-- Those records that have all six values.
SELECT organisasjonsnummer, COLUMNS(* EXCLUDE (organisasjonsnummer)) AS 'forretningsadresse_\0'
FROM logged_addresses WHERE COLUMNS(*) IS NOT NULL
