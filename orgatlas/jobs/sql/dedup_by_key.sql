-- Each identifier's first feed line, whole.
SELECT * FROM first_lines
