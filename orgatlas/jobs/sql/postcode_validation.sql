-- Domestic addresses that disagree with the postcode list.
SELECT identifier, postnummer, a.poststed,
       CASE WHEN p.poststed IS NULL THEN 'unknown_postcode'
            WHEN lower(trim(a.poststed, ' ')) = lower(trim(p.poststed, ' ')) THEN 'town_spelling'
            ELSE 'town_mismatch' END AS problem,
       p.poststed AS official_poststed, count(*) AS n_rows
FROM stored_addresses a LEFT JOIN postcodes p USING (postnummer)
WHERE landkode = 'NO' AND a.poststed IS DISTINCT FROM p.poststed GROUP BY ALL
