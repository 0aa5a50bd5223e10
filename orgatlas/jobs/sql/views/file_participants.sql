-- The first record of each numeric identifier in the feed's files.
SELECT *, count(*) OVER (PARTITION BY identifier) AS n_records
FROM file_records WHERE identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY file_id, record_no) = 1
