-- The feed cut down to the columns that the participant table keeps.
SELECT identifier, name, ehf_creditnote_2_0 FROM participant_feed
