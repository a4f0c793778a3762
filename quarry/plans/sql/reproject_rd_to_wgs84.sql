WITH addr AS (
  SELECT adres_id, straat, wijk_oms AS quarter, x, y
  FROM (SELECT *, CASE WHEN regexp_matches(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(x_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS x, CASE WHEN regexp_matches(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '[0-9]') THEN TRY_CAST(replace(replace(regexp_extract(y_coord, '^-?[0-9.]*,?[0-9]*'), '.', ''), ',', '.') AS DOUBLE) END AS y FROM addresses) WHERE x <> 0 AND y <> 0
)
SELECT adres_id, (52.1551744 + (3235.65389 * (((y - 463000.0) / 100000.0)) + -32.58297 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) + -0.2475 * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.84978 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.0655 * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.01709 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.00738 * (((x - 155000.0) / 100000.0)) + 0.0053 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) + -0.00039 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + 0.00033 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.00012 * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0))) / 3600.0) AS lat, (5.38720621 + (5260.52916 * (((x - 155000.0) / 100000.0)) + 105.94684 * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + 2.45656 * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.81885 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) + 0.05594 * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.05607 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + 0.01199 * (((y - 463000.0) / 100000.0)) + -0.00256 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + 0.00128 * (((x - 155000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + 0.00022 * (((y - 463000.0) / 100000.0)) * (((y - 463000.0) / 100000.0)) + -0.00022 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) + 0.00026 * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0)) * (((x - 155000.0) / 100000.0))) / 3600.0) AS lon FROM addr
