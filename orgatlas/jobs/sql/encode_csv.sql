-- Each directory row as a CSV record.
SELECT line FROM csv_lines
