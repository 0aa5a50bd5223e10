-- Each directory row as a minimally quoted, comma-separated record.
SELECT identifier, array_to_string([
  if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
  FOR field IN [identifier::TEXT, coalesce(name, ''), adresse, postnummer::TEXT, poststed, landkode, land]
], ',') AS line
FROM directory
