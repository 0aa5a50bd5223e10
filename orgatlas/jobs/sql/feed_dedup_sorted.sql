-- The participants, numbered by identifier.
SELECT row_number() OVER (ORDER BY identifier NULLS LAST) AS position,
       identifier, line_no, name, ehf_creditnote_2_0
FROM first_lines
