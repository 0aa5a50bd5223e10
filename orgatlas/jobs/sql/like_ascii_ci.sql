-- Whether typing a participant's official name as the search pattern would find it.
SELECT identifier, name, navn,
       translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         LIKE translate(navn, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS found
FROM stored_participants JOIN register_units ON identifier = organisasjonsnummer
