-- The ten largest employers in each county.
SELECT fylke,
       (row_number() OVER (PARTITION BY fylke ORDER BY antall_ansatte DESC, identifier))::INT AS place,
       identifier, name, antall_ansatte
FROM (
  SELECT DISTINCT fylke, identifier, name FROM directory JOIN postcodes USING (postnummer)
  WHERE landkode = 'NO'
) JOIN register_units ON identifier = organisasjonsnummer AND antall_ansatte IS NOT NULL
QUALIFY place <= 10
