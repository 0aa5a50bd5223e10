-- The first record per identifier; missing identifiers count as one, malformed ones not at all.
SELECT identifier, name, ehf_creditnote_2_0, 'no' AS sanitized FROM file_records
WHERE identifier IS NOT NULL OR identifier_text IS NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY file_id, record_no) = 1
