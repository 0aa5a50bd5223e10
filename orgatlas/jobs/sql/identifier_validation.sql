-- A verdict on each feed identifier.
SELECT identifier,
       CASE WHEN identifier NOT BETWEEN 100000000 AND 999999999 THEN 'bad_length'
            WHEN list_dot_product(string_split(identifier::TEXT, '')::INT[], [3, 2, 7, 6, 5, 4, 3, 2, 1])
                 % 11 != 0 THEN 'bad_check_digit'
            WHEN identifier NOT IN (SELECT organisasjonsnummer FROM register_units)
              THEN 'not_in_register'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines
FROM participant_feed WHERE identifier IS NOT NULL GROUP BY identifier
