-- The rows that the stored and the refreshed directory hold a different number of times.
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
FROM (SELECT *, false AS is_new FROM directory UNION ALL SELECT *, true FROM refreshed_directory)
GROUP BY ALL HAVING n_old != n_new
