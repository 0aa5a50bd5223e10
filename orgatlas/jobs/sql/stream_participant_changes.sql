-- The participant table once all changes have arrived.
SELECT identifier, if(change_id IS NULL, s.name, c.name) AS name,
       if(change_id IS NULL, s.ehf_creditnote_2_0, c.ehf_creditnote_2_0) AS ehf_creditnote_2_0,
       coalesce(sanitized, 'no') AS sanitized, change_id
FROM stored_participants s FULL JOIN (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY changed_at DESC, change_id DESC) = 1
) c USING (identifier)
WHERE identifier IS NOT NULL AND removed IS NOT TRUE
