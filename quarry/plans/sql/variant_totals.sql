WITH words AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM text_lines) GROUP BY word),
terms(term) AS (VALUES ('orlan'), ('mirela'))
SELECT term, CAST(coalesce(sum(n), 0) AS BIGINT) AS n FROM terms LEFT JOIN words ON contains(lower(word), term) GROUP BY term
