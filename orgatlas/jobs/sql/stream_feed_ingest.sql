-- The participant table once all files have landed.
SELECT identifier, file_id, name, ehf_creditnote_2_0, n_records FROM file_participants
