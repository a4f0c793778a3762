WITH words AS (SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '') AS t FROM text_lines),
pairs AS (SELECT t[i] AS first, t[i + 1] AS second, CAST(count(*) AS BIGINT) AS n FROM (SELECT t, unnest(range(1, len(t))) AS i FROM words) GROUP BY ALL),
placed AS (SELECT *, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b FROM pairs)
SELECT first, second, n, CAST(n AS DOUBLE) * total / (CAST(a AS DOUBLE) * b) AS lift FROM placed WHERE n >= 5 AND CAST(n AS HUGEINT) * total > CAST(a AS HUGEINT) * b
