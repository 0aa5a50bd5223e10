-- The addresses in the latest responses of 125 drawn candidates; 100 stand in if there are none.
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || identifier)) AS turn,
         bool_or(ehf_creditnote_2_0 IS NOT DISTINCT FROM 'Nei') OVER () AS any_candidate
  FROM file_participants
), drawn AS (
  SELECT identifier FROM ranked
  WHERE if(any_candidate, ehf_creditnote_2_0 = 'Nei', turn <= 100) ORDER BY turn LIMIT 125
)
SELECT identifier, name, adresse, postnummer, poststed, landkode, land
FROM file_participants JOIN complete_addresses USING (identifier)
WHERE response_id IN (SELECT response_id FROM latest_lookups JOIN drawn USING (identifier))
