-- The identifiers on which the two downloads differ.
SELECT identifier,
       CASE WHEN line_no IS NULL THEN 'added' WHEN file_id IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       a.name AS old_name, b.name AS new_name,
       a.ehf_creditnote_2_0 AS old_flag, b.ehf_creditnote_2_0 AS new_flag
FROM first_lines a FULL JOIN file_participants b USING (identifier)
WHERE identifier IS NOT NULL AND (
  difference != 'changed' OR old_name IS DISTINCT FROM new_name OR old_flag IS DISTINCT FROM new_flag
)
