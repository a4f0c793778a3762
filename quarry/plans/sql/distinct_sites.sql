WITH sites AS (
  SELECT DISTINCT host, regexp_extract(rtrim(host, '.'), '[^.]*$') AS tld
  FROM (SELECT CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END AS host, content_type FROM crawl_records)
  WHERE coalesce(contains(content_type, 'text/html'), false) AND host IS NOT NULL
)
SELECT host, tld FROM sites
