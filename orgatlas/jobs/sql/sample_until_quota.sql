-- The candidates in draw order until the hundredth with an address of its own.
WITH tried AS (
  SELECT row_number() OVER (ORDER BY md5('42:' || identifier)) AS draw_no, identifier,
         identifier IN (
           SELECT requested FROM complete_addresses JOIN latest_lookups USING (response_id, identifier)
         ) AS found
  FROM candidates
)
SELECT *, count(*) FILTER (found) OVER (ORDER BY draw_no) AS n_found FROM tried
QUALIFY n_found - found::INT < 100
