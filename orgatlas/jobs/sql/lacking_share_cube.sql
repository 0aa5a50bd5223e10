-- The share of lacking participants in every combination of three dimensions.
SELECT grouping(provider, organisasjonsform, division)::INT AS rolled_up,
       provider, organisasjonsform, division, count(*) AS n_participants,
       count(*) FILTER (ehf_creditnote_2_0 = 'Nei') AS n_lacking,
       n_lacking / n_participants AS lacking_share
FROM (
  SELECT *, naeringskode[:2] AS division
  FROM first_lines LEFT JOIN register_units ON identifier = organisasjonsnummer
  WHERE identifier IS NOT NULL
) GROUP BY CUBE (provider, organisasjonsform, division) HAVING n_participants > 0
