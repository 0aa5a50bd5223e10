-- Listed names that differ from the official ones. DuckDB counts edits in bytes, so each pair is
-- first spelled in an ASCII alphabet of its own.
SELECT identifier, name, navn,
       levenshtein(translate(listed, letters, ascii), translate(official, letters, ascii)) AS distance
FROM (
  SELECT identifier, name, navn,
         trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS listed,
         trim(regexp_replace(lower(navn), '[ \t\r\n]+', ' ', 'g'), ' ') AS official,
         array_to_string(list_distinct(string_split(listed || official, '')), '') AS letters,
         array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS ascii
  FROM stored_participants JOIN register_units ON identifier = organisasjonsnummer
) WHERE listed != official
