SELECT kunstwerk_id, CASE WHEN regexp_matches(replace(latitude, ',', '.'), '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:nan|inf|infinity)\s*$') THEN TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) END AS lat, CASE WHEN regexp_matches(replace(longitude, ',', '.'), '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:nan|inf|infinity)\s*$') THEN TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) END AS lon FROM artworks
