-- The stored participants plus the feed's newcomers, whose `sanitized` takes its default.
SELECT * FROM stored_participants
UNION ALL
SELECT identifier, name, ehf_creditnote_2_0, 'no'
FROM first_lines ANTI JOIN stored_participants USING (identifier) WHERE identifier IS NOT NULL
