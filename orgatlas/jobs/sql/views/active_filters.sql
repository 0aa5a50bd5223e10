-- Saved and logged searches with their inactive filters made null and A-Z lowered in the patterns.
SELECT source, id,
       if(length(postnummer) BETWEEN 1 AND 4, postnummer, NULL) AS by_postnummer,
       if(length(identifier) = 9, identifier, NULL) AS by_identifier,
       translate(nullif(COLUMNS(['name', 'adresse', 'poststed', 'land', 'landkode']), ''),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS 'by_\0',
       NOT regexp_full_match(coalesce(by_postnummer, '0'), ' *[0-9]+ *')
         OR NOT regexp_full_match(coalesce(by_identifier, '0'), ' *[0-9]+ *') AS rejected
FROM (
  SELECT 'saved' AS source, search_id AS id, * FROM saved_searches
  UNION BY NAME
  SELECT 'logged' AS source, request_id AS id, * FROM search_requests
)
