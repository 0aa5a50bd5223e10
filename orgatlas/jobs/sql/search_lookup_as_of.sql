-- Each search by number with the last successful lookup up to that moment.
SELECT request_id, wanted AS identifier, received_at, response_id, fetched_at,
       (epoch_us(received_at) - epoch_us(fetched_at)) // 1000000 AS age_seconds
FROM (
  SELECT request_id, try_cast(identifier AS BIGINT) AS wanted, received_at FROM search_requests
  WHERE length(identifier) = 9 AND regexp_full_match(identifier, ' *[0-9]+ *')
) LEFT JOIN lookups l ON l.identifier = wanted AND status = 200 AND fetched_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
