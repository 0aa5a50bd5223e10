-- The stored participants merged with the feed's.
SELECT identifier,
       if(line_no IS NULL, s.name, f.name) AS name,
       if(line_no IS NULL, s.ehf_creditnote_2_0, f.ehf_creditnote_2_0) AS ehf_creditnote_2_0,
       coalesce(s.sanitized, 'no') AS sanitized,
       CASE WHEN s.sanitized IS NULL THEN 'inserted' WHEN line_no IS NULL THEN 'absent'
            WHEN s.name IS DISTINCT FROM f.name
              OR s.ehf_creditnote_2_0 IS DISTINCT FROM f.ehf_creditnote_2_0 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored_participants s FULL JOIN first_lines f USING (identifier)
WHERE identifier IS NOT NULL
