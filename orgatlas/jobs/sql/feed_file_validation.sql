-- A verdict and counts of flawed records for each feed file.
SELECT file_id,
       CASE WHEN header IS NULL THEN 'unreadable'
            WHEN NOT list_has_all(header, ['identifier', 'name', 'EHF_CREDITNOTE_2_0'])
              THEN 'missing_column'
            WHEN len(records) = 0 THEN 'no_records' ELSE 'ok' END AS verdict,
       coalesce(len(records), 0) AS n_records,
       coalesce(len([1 FOR fields IN records IF len(fields) != len(header)]), 0) AS n_ragged,
       (SELECT count(*) FROM file_records r WHERE r.file_id = f.file_id AND identifier IS NULL)
         AS n_bad_identifier,
       (SELECT min(file_id) FROM feed_files o WHERE o.content = f.content AND o.file_id < f.file_id)
         AS duplicate_of
FROM feed_files f LEFT JOIN csv_documents ON source = 'file' AND id = file_id
