-- Where each unit's walk upwards ends.
SELECT unit AS organisasjonsnummer,
       CASE WHEN parent IS NULL THEN 'top' WHEN list_contains(path, parent) THEN 'cycle'
            ELSE 'dangling' END AS outcome,
       if(outcome = 'cycle', NULL, ancestor) AS top_unit, if(outcome = 'cycle', NULL, hops) AS depth
FROM ancestors QUALIFY hops = max(hops) OVER (PARTITION BY unit)
