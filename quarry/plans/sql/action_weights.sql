WITH clicks AS (
  SELECT candidate_number, vacancy_number, clicked_at,
         CAST(CASE ecom_action WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 4 ELSE ecom_action END AS INTEGER) AS ecom_action
  FROM click_train
), firsts AS (
  SELECT candidate_number, vacancy_number, ecom_action, min(clicked_at) AS first
  FROM clicks WHERE ecom_action IN (2, 4, 6) GROUP BY ALL
), pairs AS (
  SELECT ecom_action, EXISTS (
    SELECT 1 FROM clicks c WHERE c.ecom_action = 6 AND c.clicked_at >= f.first
      AND c.candidate_number = f.candidate_number AND c.vacancy_number = f.vacancy_number) AS done
  FROM firsts f
)
SELECT ecom_action, CAST(count(*) AS BIGINT) AS pairs, CAST(count(*) FILTER (WHERE done) AS BIGINT) AS finished,
       count(*) FILTER (WHERE done) / count(*) AS weight
FROM pairs GROUP BY ecom_action
