-- The directory with each row's JSON object.
SELECT *, to_json(d)::TEXT AS line FROM directory d
