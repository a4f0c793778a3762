WITH idx AS (SELECT function_name, CAST(row_number() OVER (ORDER BY n DESC, function_name) - 1 AS DOUBLE) AS function_index, n FROM (SELECT function_name, CAST(count(*) AS BIGINT) AS n FROM click_train WHERE function_name IS NOT NULL GROUP BY function_name))
SELECT function_name, function_index, n FROM idx
