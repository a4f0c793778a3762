SELECT 'train' AS split, candidate_number, vacancy_number, function_name, CAST(CASE ecom_action WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 4 ELSE ecom_action END AS INTEGER) AS ecom_action, clicked_at FROM click_train
UNION ALL
SELECT 'validation', candidate_number, vacancy_number, function_name, CAST(CASE ecom_action WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 4 ELSE ecom_action END AS INTEGER), clicked_at FROM click_val
