-- Runs of three or more transient lookups.
SELECT list(response_id ORDER BY fetched_at, response_id)[3] AS response_id, identifier,
       list(fetched_at ORDER BY fetched_at)[3] AS raised_at, count(*) AS n_failures,
       last(next_at ORDER BY fetched_at, response_id) AS closed_at
FROM (
  SELECT *, count(*) FILTER (NOT transient) OVER in_time AS answers,
         lead(fetched_at) OVER in_time AS next_at
  FROM lookups WINDOW in_time AS (PARTITION BY identifier ORDER BY fetched_at, response_id)
) WHERE transient GROUP BY identifier, answers HAVING n_failures >= 3
