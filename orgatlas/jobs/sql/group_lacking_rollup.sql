-- Totals over all pairs of a unit and one of its ancestors.
SELECT ancestor AS organisasjonsnummer, count(*) AS n_below, count(identifier) AS n_lacking,
       coalesce(sum(antall_ansatte) FILTER (identifier IS NOT NULL), 0)::BIGINT AS lacking_employees
FROM ancestors JOIN register_units u ON unit = u.organisasjonsnummer
LEFT JOIN stored_candidates ON unit = identifier
WHERE hops > 0 GROUP BY ancestor
