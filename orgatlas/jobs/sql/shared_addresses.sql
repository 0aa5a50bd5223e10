-- The addresses of two or more directory organisations.
SELECT landkode, postnummer,
       trim(regexp_replace(lower(adresse), '[ \t\r\n]+', ' ', 'g'), ' ') AS adresse_key,
       count(DISTINCT identifier) AS n_organisations, min(identifier) AS lowest_identifier,
       count(DISTINCT adresse) AS n_spellings
FROM directory WHERE adresse_key != '' GROUP BY ALL HAVING n_organisations > 1
