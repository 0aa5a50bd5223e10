-- How many stored participants are flagged `Nei`.
SELECT count(*) AS n FROM stored_participants WHERE ehf_creditnote_2_0 = 'Nei'
