-- The words of the stored names.
SELECT word, identifier, min(position)::INT AS first_position, count(*)::INT AS n_occurrences,
       count(*) OVER (PARTITION BY word) AS n_participants
FROM (
  SELECT identifier, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM (
    SELECT identifier, regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM stored_participants WHERE identifier IS NOT NULL
  )
) GROUP BY word, identifier
