-- One row per record of a readable document, with its missing fields made null.
SELECT source, id, header, record_no,
       [if(list_contains(tokens, field), NULL, field) FOR field IN fields] AS fields
FROM (
  SELECT source, id, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS fields
  FROM csv_documents
) JOIN missing ON true
