-- What a guarded and a forced refresh count. The guarded one commits only a sound download.
WITH asked AS (
  SELECT response_id, status FROM file_participants LEFT JOIN latest_lookups USING (identifier)
  WHERE ehf_creditnote_2_0 = 'Nei'
), fresh AS (
  SELECT identifier FROM complete_addresses WHERE response_id IN (SELECT response_id FROM asked)
), runs AS (
  SELECT unnest(['strict', 'forced']) AS mode, n_bad_files
  FROM (
    SELECT count(*) AS n_bad_files
    FROM feed_files LEFT JOIN csv_documents ON source = 'file' AND id = file_id
    WHERE list_has_all(header, ['identifier', 'name', 'EHF_CREDITNOTE_2_0']) IS NOT TRUE
  )
), decided AS (
  SELECT *, mode = 'forced' OR n_bad_files = 0 AS done FROM runs
)
SELECT mode, done AS "committed", n_bad_files,
       if(done, (SELECT count(*) FROM asked WHERE status = 200), 0) AS n_ok,
       if(done, (SELECT count(*) FROM asked WHERE status IS DISTINCT FROM 200), 0) AS n_failed,
       if(done, (SELECT count(*) FROM file_participants),
                (SELECT count(identifier) FROM stored_participants)) AS n_participants,
       if(done, (SELECT count(*) FROM fresh), (SELECT count(*) FROM stored_addresses)) AS n_addresses,
       if(done, (SELECT count(*) FROM fresh JOIN file_participants USING (identifier)), 0)
         AS n_exported
FROM decided
