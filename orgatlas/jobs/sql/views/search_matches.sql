-- Every accepted search compared with every directory row.
SELECT source, id, identifier, name, adresse, postnummer, poststed, landkode, land
FROM active_filters JOIN (
  SELECT *, translate(COLUMNS(['name', 'adresse', 'poststed', 'land', 'landkode']),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS 'folded_\0'
  FROM directory
) ON NOT rejected
  AND (by_postnummer IS NULL OR postnummer = try_cast(by_postnummer AS BIGINT))
  AND (by_identifier IS NULL OR identifier = try_cast(by_identifier AS BIGINT))
  AND (by_name IS NULL OR folded_name LIKE by_name)
  AND (by_adresse IS NULL OR folded_adresse LIKE by_adresse)
  AND (by_poststed IS NULL OR folded_poststed LIKE by_poststed)
  AND (by_land IS NULL OR folded_land LIKE by_land)
  AND (by_landkode IS NULL OR folded_landkode LIKE by_landkode)
