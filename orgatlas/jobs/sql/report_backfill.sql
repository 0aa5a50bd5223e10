-- For each month with lookups, the addresses in the then latest responses of the then candidates.
WITH months AS (
  SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month_start,
         epoch_us(month_start + INTERVAL 1 MONTH) AS cutoff
  FROM lookups
), listed AS (
  SELECT * FROM (
    SELECT month_start, identifier, name, ehf_creditnote_2_0, removed, changed_at, change_id
    FROM months JOIN changes ON epoch_us(changed_at) < cutoff
    UNION ALL
    SELECT month_start, identifier, name, ehf_creditnote_2_0, false, NULL, NULL
    FROM months JOIN stored_participants ON identifier IS NOT NULL
  )
  QUALIFY NOT removed AND row_number() OVER (
    PARTITION BY month_start, identifier ORDER BY changed_at DESC NULLS LAST, change_id DESC
  ) = 1
), answered AS (
  SELECT month_start, identifier, response_id
  FROM months JOIN lookups ON epoch_us(fetched_at) < cutoff
  QUALIFY row_number() OVER (
    PARTITION BY month_start, identifier ORDER BY fetched_at DESC, response_id DESC
  ) = 1
), used AS (
  SELECT month_start, response_id FROM answered JOIN listed USING (month_start, identifier)
  WHERE ehf_creditnote_2_0 = 'Nei'
)
SELECT month_start, identifier, name, adresse, postnummer, poststed, landkode, land,
       response_id, record_no
FROM used JOIN complete_addresses USING (response_id) JOIN listed USING (month_start, identifier)
