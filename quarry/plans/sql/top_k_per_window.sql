WITH parsed AS (SELECT seq, received, sold_at, t[1] AS material, t[2] AS item, CASE WHEN regexp_matches(t[6], '^-?[0-9]+$') THEN TRY_CAST(t[6] AS BIGINT) END AS gold, len(t) AS nt FROM (SELECT *, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS t FROM trade_lines)),
valid AS (SELECT * FROM parsed WHERE nt >= 6 AND gold IS NOT NULL),
trades AS (SELECT DISTINCT ON (seq) seq, received, sold_at, material, item, gold FROM valid ORDER BY seq, received, sold_at NULLS FIRST, material NULLS FIRST, item NULLS FIRST, gold NULLS FIRST),
win AS (
  SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, material, gold FROM (
    SELECT *, unnest(generate_series((epoch_us(received) // 5000000) * 5 - 5, (epoch_us(received) // 5000000) * 5, 5)) AS s FROM trades )
),
sums AS (SELECT window_start, window_end, material, CAST(sum(gold) AS BIGINT) AS gold, CAST(count(*) AS BIGINT) AS n FROM win GROUP BY ALL)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, material, gold FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY gold DESC, material) AS rank FROM sums) WHERE rank <= 3
