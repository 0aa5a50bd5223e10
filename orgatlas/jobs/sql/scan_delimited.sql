-- The three required columns of the landed semicolon-separated files.
SELECT identifier, name, ehf_creditnote_2_0 FROM file_records
