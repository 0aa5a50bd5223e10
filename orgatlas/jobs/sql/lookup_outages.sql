-- Runs of hours in which most lookups failed transiently.
WITH hourly AS (
  SELECT *, floor(epoch(fetched_at) / 3600)::BIGINT AS hour FROM lookups
), down AS (
  SELECT hour, hour - row_number() OVER (ORDER BY hour) AS outage FROM hourly
  GROUP BY hour HAVING count(*) >= 3 AND 2 * count(*) FILTER (transient) > count(*)
)
SELECT to_timestamp(min(hour) * 3600) AS started_at, to_timestamp((max(hour) + 1) * 3600) AS ended_at,
       count(*) AS n_lookups, count(*) FILTER (transient) AS n_transient,
       count(DISTINCT identifier) FILTER (transient) AS n_identifiers
FROM hourly JOIN down USING (hour) GROUP BY outage
