-- Each readable feed file and response body as a list of lines, each a list of unquoted fields.
SELECT source, id, lines[1] AS header, lines[2:] AS records
FROM (
  SELECT source, id, [
    [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
     FOR field IN regexp_extract_all(line || ';', '((?:"[^"]*")+|[^;]*);', 1)]
    FOR line IN regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n])+')
  ] AS lines
  FROM (
    SELECT 'file' AS source, file_id AS id, regexp_replace(content, '^\x{FEFF}', '') AS text
    FROM feed_files
    UNION
    SELECT 'body', response_id, regexp_replace(body, '^\x{FEFF}', '') FROM register_responses
  )
  WHERE regexp_full_match(text || ';', '(?:(?:(?:"[^"]*")+|[^";\r\n]*)(?:;|\r?\n))*')
)
WHERE len(lines) > 0
