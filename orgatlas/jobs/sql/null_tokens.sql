-- The bulk extract's business addresses, with markers such as `N/A` made null.
SELECT organisasjonsnummer, fields[1] AS adresse, fields[2] AS postnummer, fields[3] AS poststed,
       fields[4] AS landkode, fields[5] AS land
FROM (
  SELECT organisasjonsnummer, [
    if(list_contains(tokens, field), NULL, field)
    FOR field IN [a.adresse, a.postnummer, a.poststed, a.landkode, a.land]
  ] AS fields
  FROM (SELECT organisasjonsnummer, forretningsadresse AS a FROM register_units) JOIN missing ON true
)
