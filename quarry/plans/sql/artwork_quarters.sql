WITH addr AS (
  SELECT adres_id, straat, wijk_oms AS quarter, x, y
  FROM (SELECT *, CASE WHEN regexp_matches(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS x, CASE WHEN regexp_matches(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS y FROM addresses) WHERE x <> 0 AND y <> 0
),
art AS (
  SELECT kunstwerk_id, naam, jaar, lat, lon, (155000.0 + (190094.945 * ((0.36 * (lon - 5.38720621))) + -11832.228 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) + -114.221 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) + -32.391 * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + -0.705 * ((0.36 * (lat - 52.1551744))) + -2.34 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) + -0.608 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + -0.008 * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + 0.148 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))))) AS x, (463000.0 + (309056.544 * ((0.36 * (lat - 52.1551744))) + 3638.893 * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + 73.077 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) + -157.984 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + 59.788 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) + 0.433 * ((0.36 * (lon - 5.38720621))) + -6.439 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + -0.032 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) + 0.092 * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) + -0.054 * ((0.36 * (lat - 52.1551744))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))) * ((0.36 * (lon - 5.38720621))))) AS y
  FROM (SELECT kunstwerk_id, naam, TRY_CAST(trunc(CASE WHEN regexp_matches(bouwjaar, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:nan|inf|infinity)\s*$') THEN TRY_CAST(bouwjaar AS DOUBLE) END) AS INTEGER) AS jaar, CASE WHEN regexp_matches(replace(latitude, ',', '.'), '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:nan|inf|infinity)\s*$') THEN TRY_CAST(replace(latitude, ',', '.') AS DOUBLE) END AS lat,
               CASE WHEN regexp_matches(replace(longitude, ',', '.'), '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:nan|inf|infinity)\s*$') THEN TRY_CAST(replace(longitude, ',', '.') AS DOUBLE) END AS lon FROM artworks)
  WHERE jaar IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT art.kunstwerk_id, addr.adres_id, art.naam, art.jaar, addr.quarter
  FROM art JOIN addr ON abs(art.x - addr.x) < 20 AND abs(art.y - addr.y) < 20
)
SELECT naam, quarter, min(jaar) AS jaar FROM pairs GROUP BY naam, quarter
