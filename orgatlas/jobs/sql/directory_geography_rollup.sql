-- The directory by country, town and postcode.
SELECT CASE grouping(landkode, poststed, postnummer)
         WHEN 0 THEN 'postcode' WHEN 1 THEN 'town' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       landkode, poststed, postnummer, count(*) AS n_rows,
       count(DISTINCT identifier) AS n_organisations
FROM directory GROUP BY ROLLUP (landkode, poststed, postnummer)
