-- Each directory row as an indexed, escaped table row.
SELECT row_index, identifier, '<tr><th>' || row_index || '</th>' || array_to_string([
  '<td>' || replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>'
  FOR cell IN [identifier::TEXT, coalesce(name, 'None'), adresse, postnummer::TEXT, poststed, landkode, land]
], '') || '</tr>' AS line
FROM (
  SELECT *, row_number() OVER (ORDER BY identifier, adresse, postnummer, poststed, landkode, land) - 1
              AS row_index
  FROM directory
)
