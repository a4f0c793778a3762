SELECT adres_id, x, y FROM (SELECT *, CASE WHEN regexp_matches(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS x, CASE WHEN regexp_matches(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS y FROM addresses) WHERE x <> 0 AND y <> 0
