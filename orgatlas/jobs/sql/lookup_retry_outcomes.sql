-- Transient failures by how long the next lookup took to come, and whether it got an answer.
SELECT status,
       CASE WHEN wait IS NULL THEN 'never' WHEN wait <= INTERVAL 1 MINUTE THEN 'up_to_a_minute'
            WHEN wait <= INTERVAL 1 HOUR THEN 'up_to_an_hour'
            WHEN wait <= INTERVAL 24 HOURS THEN 'up_to_a_day' ELSE 'longer' END AS waited,
       count(*) AS n_failures, count(*) FILTER (NOT failed_again) AS n_recovered
FROM (
  SELECT *, to_microseconds(epoch_us(lead(fetched_at) OVER in_time) - epoch_us(fetched_at)) AS wait,
         lead(transient) OVER in_time AS failed_again
  FROM lookups WINDOW in_time AS (PARTITION BY identifier ORDER BY fetched_at, response_id)
) WHERE transient GROUP BY ALL
