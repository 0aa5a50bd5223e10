-- The log without copies; a body is named by the first response that has it.
SELECT response_id, make_timestamp(epoch_us(fetched_at))::DATE AS day, identifier, fetched_at,
       status, elapsed_ms,
       if(body IS NULL, NULL, min(response_id) OVER (PARTITION BY body)) AS body_id, body
FROM lookups
