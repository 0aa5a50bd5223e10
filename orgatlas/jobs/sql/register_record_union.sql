-- All records of the successful responses.
SELECT * EXCLUDE (fetched_at) FROM body_records
