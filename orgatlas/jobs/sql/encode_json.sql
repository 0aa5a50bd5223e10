-- Each directory row as a JSON object.
SELECT to_json(d)::TEXT AS line FROM directory d
