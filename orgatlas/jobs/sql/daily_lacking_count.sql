-- Every identifier's state at the end of every day, counted.
WITH states AS (
  SELECT identifier, (changed_at AT TIME ZONE 'UTC')::DATE AS since, changed_at, change_id,
         NOT removed AS listed, lacking
  FROM changes
  UNION ALL BY NAME
  SELECT identifier, true AS listed, ehf_creditnote_2_0 = 'Nei' AS lacking
  FROM stored_participants WHERE identifier IS NOT NULL
), calendar AS (
  SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS day FROM states
)
SELECT day, count(*) FILTER (listed) AS n_listed, count(*) FILTER (lacking) AS n_lacking
FROM (
  SELECT * FROM calendar JOIN states ON coalesce(since <= day, true)
  QUALIFY row_number() OVER (
    PARTITION BY day, identifier ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
) GROUP BY day
