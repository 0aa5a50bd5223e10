-- One label per organisation, in batches of 500 per country.
WITH one_each AS (
  SELECT * FROM directory QUALIFY row_number() OVER (
    PARTITION BY identifier ORDER BY landkode, postnummer, adresse, poststed, land) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY landkode ORDER BY postnummer, identifier) - 1 AS n
  FROM one_each
)
SELECT identifier, landkode, n // 500 + 1 AS batch_no, (n % 500 + 1)::INT AS place,
       concat_ws(chr(10), coalesce(name, ''), adresse, printf('%04d %s', postnummer, poststed), land)
         AS label
FROM ranked
