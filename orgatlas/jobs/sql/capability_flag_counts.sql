-- The participants by each capability's flag.
SELECT capability,
       count(*) FILTER (is_first AND flags[i] = 'Nei') AS n_nei,
       count(*) FILTER (is_first AND flags[i] = 'Ja') AS n_ja,
       count(*) FILTER (is_first AND flags[i] IS NULL) AS n_null,
       count(*) FILTER (is_first AND flags[i] NOT IN ('Nei', 'Ja')) AS n_other,
       count(*) FILTER (flags[i] = 'Nei') AS n_nei_lines
FROM (VALUES (1, 'ehf_invoice_2_0'), (2, 'ehf_creditnote_2_0'), (3, 'ehf_order_1_0')) c(i, capability)
LEFT JOIN (
  SELECT [ehf_invoice_2_0, ehf_creditnote_2_0, ehf_order_1_0] AS flags,
         line_no IN (SELECT line_no FROM first_lines) AS is_first
  FROM participant_feed
) ON true GROUP BY capability
