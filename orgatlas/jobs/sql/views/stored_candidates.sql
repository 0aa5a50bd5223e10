-- The stored participants that lack the capability.
SELECT identifier, name FROM stored_participants
WHERE identifier IS NOT NULL AND ehf_creditnote_2_0 = 'Nei'
