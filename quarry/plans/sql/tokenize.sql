SELECT doc, line_no, CAST(pos AS INTEGER) AS pos, token FROM (SELECT doc, line_no, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM (SELECT doc, line_no, list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '') AS toks FROM text_lines))
