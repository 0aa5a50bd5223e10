-- The logged arguments that have a problem.
SELECT DISTINCT request_id, argument, value,
       CASE WHEN argument = 'encoding'
              THEN if(lower(value) IN ('json', 'csv', 'html'), NULL, 'unknown_encoding')
            WHEN argument NOT IN ('postnummer', 'identifier') THEN if('"' IN value, 'quote', NULL)
            WHEN if(argument = 'postnummer', length(value) > 4, length(value) != 9) THEN 'ignored'
            WHEN NOT regexp_full_match(value, ' *[0-9]+ *') THEN 'not_a_number' END AS problem,
       caller_id
FROM search_requests UNPIVOT (value FOR argument IN (
  postnummer, name, adresse, poststed, land, landkode, identifier, encoding))
WHERE value != '' AND problem IS NOT NULL
