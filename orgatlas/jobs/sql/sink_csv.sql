-- The directory written as CSV and parsed back.
SELECT * REPLACE (nullif(name, '') AS name, nullif(adresse, '') AS adresse) FROM directory
