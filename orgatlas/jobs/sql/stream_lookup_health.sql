-- Every lookup counted in the four periods that cover it.
SELECT to_timestamp((floor(epoch(fetched_at) / 900) - back) * 900) AS period_start,
       count(*) AS n_lookups, count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (transient) AS n_transient, (n_lookups - n_ok) / n_lookups AS failure_rate,
       max(elapsed_ms) AS max_elapsed_ms
FROM lookups, range(4) quarters(back) GROUP BY period_start
