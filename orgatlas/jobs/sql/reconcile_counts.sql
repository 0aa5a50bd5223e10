-- How many rows looking up the stored candidates would give at each stage.
SELECT 'lookups_ok' AS stage, count(*) AS n_rows
FROM latest_lookups JOIN stored_candidates USING (identifier) WHERE status = 200
UNION ALL SELECT 'clean_addresses', count(*) FROM looked_up_addresses
UNION ALL SELECT 'stored_addresses', count(*) FROM stored_addresses
UNION ALL
SELECT 'exported', count(*) FROM looked_up_addresses JOIN stored_participants USING (identifier)
