-- The sizes of the old tables while a refresh is stopped, and of the new ones afterwards.
SELECT 'stopped' AS phase,
       (SELECT count(*) FROM stored_participants) AS n_participants,
       (SELECT count(*) FROM stored_participants WHERE sanitized = 'yes') AS n_sanitized,
       (SELECT count(*) FROM stored_addresses) AS n_addresses,
       (SELECT count(*) FROM directory) AS n_directory
UNION ALL
SELECT unnest(['restarted', 'repeated']),
       (SELECT count(*) FROM first_lines),
       (SELECT count(DISTINCT identifier) FROM refreshed_directory),
       (SELECT count(*) FROM refreshed_addresses),
       (SELECT count(*) FROM refreshed_directory)
