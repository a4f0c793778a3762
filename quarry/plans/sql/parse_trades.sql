WITH parsed AS (SELECT seq, received, sold_at, t[1] AS material, t[2] AS item, CASE WHEN regexp_matches(t[6], '^-?[0-9]+$') THEN TRY_CAST(t[6] AS BIGINT) END AS gold, len(t) AS nt FROM (SELECT *, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS t FROM trade_lines)),
valid AS (SELECT * FROM parsed WHERE nt >= 6 AND gold IS NOT NULL)
SELECT seq, received, material, item, gold FROM valid
