-- The stored participants that are marked as having an address.
SELECT * FROM stored_participants WHERE sanitized = 'yes'
