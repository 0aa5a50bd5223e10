-- Consecutive observations of an organisation at two different official postcodes, by county.
WITH observed AS (
  SELECT a.*, fylke
  FROM complete_addresses a LEFT JOIN postcodes p ON a.postnummer = p.postnummer AND landkode = 'NO'
  WHERE identifier = requested
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY record_no) = 1
), steps AS (
  SELECT identifier, fylke AS from_fylke, lead(fylke) OVER in_time AS to_fylke,
         postnummer != lead(postnummer) OVER in_time AS moved
  FROM observed WINDOW in_time AS (PARTITION BY identifier ORDER BY fetched_at, response_id)
)
SELECT from_fylke, to_fylke, count(*) AS n_moves, count(DISTINCT identifier) AS n_organisations
FROM steps WHERE moved AND from_fylke IS NOT NULL AND to_fylke IS NOT NULL GROUP BY ALL
