-- The records of the CSV export.
SELECT * FROM csv_lines
