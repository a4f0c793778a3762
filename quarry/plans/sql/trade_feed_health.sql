WITH parsed AS (SELECT *, CASE WHEN regexp_matches(t[6], '^-?[0-9]+$') THEN TRY_CAST(t[6] AS BIGINT) END AS gold FROM (SELECT *, regexp_split_to_array(value, '[ \t\n\x0B\f\r]+') AS t FROM trade_lines)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received) AS copy FROM parsed)
SELECT date_trunc('minute', received::TIMESTAMP) AS window_start, count(*) AS lines,
  count(*) FILTER (len(t) < 6 OR gold IS NULL) AS invalid, count(*) FILTER (copy > 1) AS resent,
  max((epoch_us(received) - epoch_us(sold_at)) / 1000000.0)::DOUBLE AS max_delay
FROM ranked GROUP BY ALL
