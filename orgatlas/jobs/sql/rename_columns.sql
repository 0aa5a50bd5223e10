-- The records under the address table's column names.
SELECT * RENAME (organisasjonsnummer AS identifier) FROM logged_addresses
