-- The store's address table in full.
SELECT * FROM stored_addresses
