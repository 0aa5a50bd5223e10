-- The directory written in all three formats and parsed back from each.
SELECT *, unnest(['json', 'html']) AS format FROM directory
UNION ALL
SELECT * REPLACE (nullif(name, '') AS name, nullif(adresse, '') AS adresse), 'csv' FROM directory
