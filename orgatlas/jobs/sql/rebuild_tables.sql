-- Start both stored tables over: the feed's participants, unmarked, and no addresses.
SELECT identifier, name, ehf_creditnote_2_0, 'no' AS sanitized FROM first_lines
