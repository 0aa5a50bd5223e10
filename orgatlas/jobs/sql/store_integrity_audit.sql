-- Each identifier's issues across the two stored tables.
SELECT * FROM (
  SELECT identifier, unnest([
    if(sanitized IS NULL, 'orphan_address', NULL),
    if(sanitized = 'yes' AND n IS NULL, 'marked_without_address', NULL),
    if(sanitized != 'yes' AND n > 0, 'address_not_marked', NULL),
    if(sanitized = 'yes' AND ehf_creditnote_2_0 IS DISTINCT FROM 'Nei', 'marked_not_lacking', NULL),
    if(n > n_different, 'repeated_address', NULL),
    if(n_different > 1, 'several_addresses', NULL)
  ]) AS issue, coalesce(n, 0) AS n_addresses
  FROM stored_participants FULL JOIN (
    SELECT identifier, count(*) AS n, count(DISTINCT a) AS n_different
    FROM stored_addresses a GROUP BY identifier
  ) USING (identifier)
) WHERE identifier IS NOT NULL AND issue IS NOT NULL
