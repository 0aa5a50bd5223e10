-- The identifiers with several feed lines.
SELECT identifier, count(*) AS n_lines, count(DISTINCT name) AS n_names,
       count(DISTINCT provider) AS n_providers,
       count(*) FILTER (ehf_creditnote_2_0 = 'Nei') AS n_nei,
       first(ehf_creditnote_2_0 ORDER BY line_no) AS first_flag,
       last(ehf_creditnote_2_0 ORDER BY line_no) AS last_flag,
       n_nei BETWEEN 1 AND n_lines - 1 AS contested
FROM participant_feed WHERE identifier IS NOT NULL GROUP BY identifier HAVING n_lines > 1
