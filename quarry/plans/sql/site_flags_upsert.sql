WITH pages AS (
  SELECT host, regexp_extract(rtrim(host, '.'), '[^.]*$') AS tld, warc_date, len(list_filter(regexp_extract_all(split_part(coalesce(try(decode(payload)), replace(replace(replace(replace(CAST(payload AS VARCHAR), '\x0A', chr(10)), '\x0D', chr(13)), '\x22', chr(34)), '\x27', chr(39))), '<body', 1), '<link rel=(''stylesheet''|"stylesheet")[^\n\r\x{85}\x{2028}\x{2029}]*/>'), lambda s: contains(s, 'bootstrap.min.css') OR contains(s, 'bootstrap.css'))) > 0 AS fw
  FROM (SELECT *, CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END AS host FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records))
  WHERE coalesce(contains(content_type, 'text/html'), false) AND host IS NOT NULL
)
SELECT host, any_value(tld) AS tld, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE fw) AS BIGINT) AS framework_pages,
       min(warc_date) AS first_seen, max(warc_date) AS last_seen,
       count(*) FILTER (WHERE fw) > 0 AS uses_framework
FROM pages GROUP BY host
