-- The latest logged response of each stored candidate.
SELECT identifier, response_id, fetched_at, status, elapsed_ms, body
FROM latest_lookups JOIN stored_candidates USING (identifier)
