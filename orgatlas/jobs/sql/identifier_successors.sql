-- Chains of numbers that the register answers with another number.
WITH RECURSIVE links AS (
  SELECT requested AS identifier, try_cast(organisasjonsnummer AS BIGINT) AS successor
  FROM body_records
  WHERE record_no = 1 AND regexp_full_match(organisasjonsnummer, ' *[0-9]{1,18} *')
    AND successor != requested AND response_id IN (
      SELECT last(response_id ORDER BY fetched_at, response_id) FROM lookups
      WHERE status = 200 GROUP BY identifier)
), walk(identifier, successor, reached, path) AS (
  SELECT identifier, successor, successor, [identifier] FROM links
  UNION ALL
  SELECT w.identifier, w.successor, l.successor, list_append(path, reached)
  FROM walk w JOIN links l ON l.identifier = reached WHERE NOT list_contains(path, reached)
)
SELECT identifier, successor, if(loops, NULL, reached) AS final_identifier,
       if(loops, NULL, len(path))::INT AS hops, loops
FROM (SELECT *, list_contains(path, reached) AS loops FROM walk)
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY identifier)
