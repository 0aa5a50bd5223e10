-- The feed's participants that lack the capability.
SELECT identifier, name FROM first_lines WHERE identifier IS NOT NULL AND ehf_creditnote_2_0 = 'Nei'
