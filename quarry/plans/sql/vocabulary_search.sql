WITH words AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM text_lines) GROUP BY word)
SELECT word, n FROM words WHERE contains(lower(word), 'orlan')
