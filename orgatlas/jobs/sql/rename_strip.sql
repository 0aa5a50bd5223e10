-- The records with the prefix taken out of their column names.
SELECT * FROM logged_addresses
