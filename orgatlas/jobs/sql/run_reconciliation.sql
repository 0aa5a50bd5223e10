-- The number of rows at each stage of a full refresh.
WITH answered AS (
  SELECT response_id FROM latest_lookups JOIN candidates USING (identifier) WHERE status = 200
)
SELECT 'feed_lines' AS stage, count(*) AS n_rows FROM participant_feed
UNION ALL SELECT 'participants', count(*) FROM first_lines
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'lookups_ok', count(*) FROM answered
UNION ALL SELECT 'records', count(*) FROM body_records JOIN answered USING (response_id)
UNION ALL SELECT 'clean_addresses', count(*) FROM refreshed_addresses
UNION ALL SELECT 'addresses_read_back', count(*) FROM refreshed_addresses
UNION ALL SELECT 'sanitized', count(DISTINCT identifier) FROM refreshed_directory
UNION ALL SELECT 'exported', count(*) FROM refreshed_directory
