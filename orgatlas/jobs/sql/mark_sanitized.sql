-- The stored participants, marked where they have an address.
SELECT identifier, name, ehf_creditnote_2_0,
       if(identifier IN (SELECT identifier FROM stored_addresses), 'yes', sanitized) AS sanitized
FROM stored_participants
