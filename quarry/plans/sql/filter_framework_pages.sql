SELECT file, record_offset, url FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records) WHERE coalesce(contains(content_type, 'text/html'), false) AND len(list_filter(regexp_extract_all(split_part(coalesce(try(decode(payload)), replace(replace(replace(replace(CAST(payload AS VARCHAR), '\x0A', chr(10)), '\x0D', chr(13)), '\x22', chr(34)), '\x27', chr(39))), '<body', 1), '<link rel=(''stylesheet''|"stylesheet")[^\n\r\x{85}\x{2028}\x{2029}]*/>'), lambda s: contains(s, 'bootstrap.min.css') OR contains(s, 'bootstrap.css'))) > 0
