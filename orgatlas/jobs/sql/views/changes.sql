-- The change notices that have an identifier, without copies.
SELECT DISTINCT *, change_kind IS NOT DISTINCT FROM 'remove' AS removed,
       NOT removed AND ehf_creditnote_2_0 IS NOT DISTINCT FROM 'Nei' AS lacking
FROM participant_changes WHERE identifier IS NOT NULL
