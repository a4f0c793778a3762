SELECT word, doc, CAST(count(*) AS BIGINT) AS n, list_sort(list_distinct(list(line_no))) AS lines
FROM (SELECT doc, line_no, unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word FROM text_lines)
GROUP BY word, doc
