-- Every header name in the successful responses.
SELECT column_name, count(DISTINCT id) AS n_documents, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(record_no) AS n_records,
       count(record_no) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
       max(length(value)) AS max_length
FROM (
  SELECT *, fields[list_position(header, column_name)] AS value
  FROM (
    SELECT source, id, fetched_at, unnest(list_distinct(header)) AS column_name
    FROM csv_documents JOIN lookups ON source = 'body' AND id = response_id AND status = 200
  ) LEFT JOIN csv_records USING (source, id)
) GROUP BY column_name
