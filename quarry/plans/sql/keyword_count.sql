SELECT keyword, CAST(count(*) AS BIGINT) AS n FROM (SELECT CASE WHEN contains(translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'orlan') THEN 'orlan' WHEN contains(translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'mirela') THEN 'mirela' END AS keyword FROM (SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS token FROM text_lines)) WHERE keyword IS NOT NULL GROUP BY keyword
