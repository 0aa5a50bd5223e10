-- The candidates among the stored participants.
SELECT * FROM stored_candidates
