SELECT file, record_offset, url, tld
FROM (SELECT file, record_offset, url, regexp_extract(rtrim(CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END, '.'), '[^.]*$') AS tld FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records))
WHERE tld IN (SELECT tld FROM tld_countries)
