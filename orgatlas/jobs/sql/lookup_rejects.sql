-- The candidates whose latest response is absent or not 200.
SELECT identifier, name,
       CASE WHEN response_id IS NULL THEN 'never_looked_up'
            WHEN status IS NULL THEN 'no_answer' ELSE 'bad_status' END AS reason,
       status, fetched_at,
       (SELECT count(*) FROM lookups l WHERE l.identifier = c.identifier) AS n_lookups
FROM candidates c LEFT JOIN latest_lookups USING (identifier)
WHERE status IS DISTINCT FROM 200
