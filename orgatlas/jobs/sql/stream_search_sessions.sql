-- Each caller's requests, cut wherever more than 30 minutes pass.
WITH paced AS (
  SELECT caller_id, received_at,
         coalesce(by_postnummer, by_identifier, by_name, by_adresse, by_poststed, by_land, by_landkode)
           IS NULL AS unfiltered,
         received_at > lag(received_at) OVER (PARTITION BY caller_id ORDER BY received_at)
           + INTERVAL 30 MINUTES AS after_pause
  FROM (SELECT DISTINCT * FROM search_requests)
  JOIN active_filters ON source = 'logged' AND id = request_id WHERE caller_id IS NOT NULL
)
SELECT caller_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS n_requests, count(*) FILTER (unfiltered) AS n_unfiltered
FROM (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY caller_id ORDER BY received_at) AS pauses
  FROM paced
) GROUP BY caller_id, pauses
