-- All records of the feed's files.
SELECT * FROM file_records
