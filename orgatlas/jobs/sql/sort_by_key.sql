-- All feed lines by ascending identifier, null last, repeats in the order of the download.
SELECT * FROM participant_feed ORDER BY identifier NULLS LAST, line_no
