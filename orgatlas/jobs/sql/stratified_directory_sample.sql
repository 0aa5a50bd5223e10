-- The first tenth of each town's organisations in draw order.
SELECT *, n_members / ceil(n_members / 10) AS weight FROM (
  SELECT *,
         row_number() OVER (PARTITION BY landkode, poststed ORDER BY md5('42:' || identifier)) AS draw_no,
         count(*) OVER (PARTITION BY landkode, poststed) AS n_members
  FROM (SELECT DISTINCT landkode, poststed, identifier FROM directory)
) WHERE draw_no <= ceil(n_members / 10)
