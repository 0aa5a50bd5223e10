-- Each identifier's first feed line, null being one identifier.
SELECT * FROM participant_feed
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY line_no) = 1
