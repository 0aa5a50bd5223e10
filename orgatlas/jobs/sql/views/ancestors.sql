-- Every unit with itself and with each unit above it, up to where the walk would repeat itself.
WITH RECURSIVE walk(unit, ancestor, parent, path) AS (
  SELECT organisasjonsnummer, organisasjonsnummer, overordnet_enhet, [organisasjonsnummer]
  FROM register_units
  UNION ALL
  SELECT unit, organisasjonsnummer, overordnet_enhet, list_append(path, organisasjonsnummer)
  FROM walk JOIN register_units ON organisasjonsnummer = parent
  WHERE NOT list_contains(path, parent)
)
SELECT *, (len(path) - 1)::INT AS hops FROM walk
