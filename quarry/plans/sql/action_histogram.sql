SELECT CAST(CASE ecom_action WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 4 ELSE ecom_action END AS INTEGER) AS ecom_action, CAST(count(*) AS BIGINT) AS n FROM click_val GROUP BY ALL
