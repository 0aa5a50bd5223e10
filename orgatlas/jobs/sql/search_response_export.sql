-- The format and the extent of each saved search's answer.
SELECT search_id,
       if(lower(encoding) IN ('csv', 'html'), lower(encoding), 'json') AS format,
       'text/' || format || '; charset=utf-8' AS content_type,
       rejected, if(rejected, NULL, coalesce(n, 0)) AS n_rows, min_identifier, max_identifier
FROM saved_searches JOIN active_filters f ON source = 'saved' AND id = search_id
LEFT JOIN (
  SELECT id, count(*) AS n, min(identifier) AS min_identifier, max(identifier) AS max_identifier
  FROM search_matches WHERE source = 'saved' GROUP BY id
) USING (id)
