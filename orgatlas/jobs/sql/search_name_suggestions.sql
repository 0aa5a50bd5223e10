-- Every unmatched term compared with every name. DuckDB counts edits in bytes, so each pair is
-- first spelled in an ASCII alphabet of its own.
WITH names AS (
  SELECT DISTINCT identifier, name, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM directory WHERE name IS NOT NULL
), terms AS (
  SELECT by_name AS term, count(*) AS n_requests FROM active_filters
  WHERE source = 'logged' AND NOT regexp_matches(by_name, '[%_]')
    AND by_name NOT IN (SELECT folded FROM names)
  GROUP BY term
), compared AS (
  SELECT term, identifier, name,
         array_to_string(list_distinct(string_split(term || folded, '')), '') AS letters,
         levenshtein(translate(term, letters, ascii), translate(folded, letters, ascii))::INT AS distance
  FROM terms JOIN names ON abs(length(term) - length(folded)) <= 2,
       (SELECT array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS ascii)
), nearest AS (
  SELECT * EXCLUDE (letters) FROM compared WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, identifier) = 1
)
SELECT * FROM terms LEFT JOIN nearest USING (term)
