-- Both downloads in one table, each has columns that the other lacks.
SELECT * FROM participant_feed UNION ALL BY NAME SELECT * FROM file_records
