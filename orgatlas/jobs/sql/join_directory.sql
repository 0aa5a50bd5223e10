-- The whole directory.
SELECT * FROM directory
