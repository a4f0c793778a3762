WITH applied AS (
  SELECT DISTINCT candidate_number AS c, vacancy_number AS v FROM click_train WHERE ecom_action IN (3, 4, 5, 6)
), sizes AS (
  SELECT v, count(*) AS n FROM applied GROUP BY v
), pairs AS (
  SELECT a.v, b.v AS w, count(*) AS shared FROM applied a JOIN applied b ON a.c = b.c AND a.v != b.v GROUP BY ALL HAVING count(*) >= 2
), scored AS (
  SELECT p.v, p.w, shared, shared / (s.n + t.n - shared) AS similarity FROM pairs p JOIN sizes s ON s.v = p.v JOIN sizes t ON t.v = p.w
)
SELECT v AS vacancy_number, CAST(row_number() OVER best AS INTEGER) AS rank, w AS similar_vacancy, shared, similarity
FROM scored WINDOW best AS (PARTITION BY v ORDER BY similarity DESC, w) QUALIFY row_number() OVER best <= 10
