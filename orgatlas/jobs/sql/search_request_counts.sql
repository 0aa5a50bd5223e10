-- The extent of each logged request's answer.
SELECT id AS request_id, rejected, if(rejected, NULL, count(identifier)) AS n_rows,
       min(identifier) AS min_identifier
FROM active_filters LEFT JOIN search_matches USING (source, id)
WHERE source = 'logged' GROUP BY id, rejected
