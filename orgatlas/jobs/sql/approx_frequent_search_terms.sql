-- The terms with at least 1% of their filter's uses.
SELECT argument, translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       count(*) AS n_estimated, (sum(count(*)) OVER (PARTITION BY argument))::BIGINT AS n_uses
FROM (SELECT DISTINCT * FROM search_requests) UNPIVOT (value FOR argument IN (
  postnummer, name, adresse, poststed, land, landkode, identifier))
WHERE value != '' GROUP BY argument, term
QUALIFY n_estimated * 100 >= n_uses
