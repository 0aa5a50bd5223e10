-- The stored candidates that are due for a lookup. The reasons sort alphabetically by urgency.
SELECT *, row_number() OVER (ORDER BY reason, last_fetched_at, identifier) AS queue_no
FROM (
  SELECT identifier,
         CASE WHEN response_id IS NULL THEN 'never' WHEN transient THEN 'retry'
              WHEN fetched_at + INTERVAL 720 HOURS < (SELECT max(fetched_at) FROM lookups) THEN 'stale'
         END AS reason,
         fetched_at AS last_fetched_at
  FROM stored_candidates LEFT JOIN latest_lookups USING (identifier)
)
WHERE reason IS NOT NULL
