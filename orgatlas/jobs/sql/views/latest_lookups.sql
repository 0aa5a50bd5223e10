-- Each identifier's latest response.
SELECT * FROM lookups
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY fetched_at DESC, response_id DESC) = 1
