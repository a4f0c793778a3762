WITH idx AS (SELECT function_name, CAST(row_number() OVER (ORDER BY n DESC, function_name) - 1 AS DOUBLE) AS function_index, n FROM (SELECT function_name, CAST(count(*) AS BIGINT) AS n FROM click_train WHERE function_name IS NOT NULL GROUP BY function_name))
SELECT c.candidate_number, i.function_index, CAST(sum(CAST(CASE c.ecom_action WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 4 ELSE c.ecom_action END AS INTEGER)) AS BIGINT) AS ecom_action FROM click_val c JOIN idx i ON c.function_name = i.function_name GROUP BY c.candidate_number, i.function_index
