WITH pages AS (
  SELECT CAST(warc_date AT TIME ZONE 'UTC' AS DATE) AS day, host, regexp_extract(rtrim(host, '.'), '[^.]*$') AS tld, len(list_filter(regexp_extract_all(split_part(coalesce(try(decode(payload)), replace(replace(replace(replace(CAST(payload AS VARCHAR), '\x0A', chr(10)), '\x0D', chr(13)), '\x22', chr(34)), '\x27', chr(39))), '<body', 1), '<link rel=(''stylesheet''|"stylesheet")[^\n\r\x{85}\x{2028}\x{2029}]*/>'), lambda s: contains(s, 'bootstrap.min.css') OR contains(s, 'bootstrap.css'))) > 0 AS fw
  FROM (SELECT *, CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END AS host FROM crawl_records)
  WHERE coalesce(contains(content_type, 'text/html'), false) AND host IS NOT NULL
),
sites AS (SELECT day, tld, host, bool_or(fw) AS framework FROM pages GROUP BY day, tld, host),
per_day AS (
  SELECT day, tld, CAST(count(*) FILTER (WHERE framework) AS BIGINT) AS framework_sites,
         CAST(count(*) AS BIGINT) AS sites
  FROM sites GROUP BY day, tld
)
SELECT p.day, p.tld, d.country, p.framework_sites, p.sites, p.framework_sites / p.sites AS ratio
FROM per_day p JOIN (SELECT tld, replace(country, '\', '') AS country FROM tld_countries) d ON p.tld = d.tld
