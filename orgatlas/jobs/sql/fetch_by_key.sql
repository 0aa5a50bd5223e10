-- One request for each stored candidate, in a single pass.
SELECT identifier, 'https://register.example/enhet/' || identifier || '.csv' AS url,
       if(response_id IS NULL, 404, l.status) AS status, if(l.status IS NULL, NULL, body) AS body
FROM stored_candidates LEFT JOIN latest_lookups l USING (identifier)
