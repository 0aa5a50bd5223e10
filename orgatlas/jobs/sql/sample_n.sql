-- A repeatable draw of 125 stored candidates.
SELECT * FROM stored_candidates ORDER BY md5('42:' || identifier) LIMIT 125
