-- An address table that the stored rows create and to which the looked-up ones are added.
SELECT * FROM stored_addresses UNION ALL SELECT * EXCLUDE (requested) FROM looked_up_addresses
