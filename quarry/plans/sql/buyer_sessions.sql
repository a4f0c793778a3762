WITH parsed AS (SELECT seq, received, sold_at, t[1] AS material, t[2] AS item, t[5] AS buyer, CASE WHEN regexp_matches(t[6], '^-?[0-9]+$') THEN TRY_CAST(t[6] AS BIGINT) END AS gold, len(t) AS nt FROM (SELECT *, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS t FROM trade_lines)),
valid AS (SELECT * FROM parsed WHERE nt >= 6 AND gold IS NOT NULL),
trades AS (SELECT DISTINCT ON (seq) * FROM valid ORDER BY seq, received, sold_at NULLS FIRST, material NULLS FIRST, item NULLS FIRST, gold NULLS FIRST, buyer NULLS FIRST),
starts AS (SELECT *, received - lag(received) OVER (PARTITION BY buyer ORDER BY received, seq) > INTERVAL 5 MINUTE AS new FROM trades),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY buyer ORDER BY received, seq) AS session FROM starts)
SELECT buyer, min(received) AS session_start, max(received) AS session_end, CAST(count(*) AS BIGINT) AS n, CAST(sum(gold) AS BIGINT) AS gold
FROM numbered GROUP BY buyer, session
