-- The logged responses with status 200.
SELECT * FROM register_responses WHERE status = 200
