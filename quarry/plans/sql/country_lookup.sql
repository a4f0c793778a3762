SELECT r.file, r.record_offset, r.tld, coalesce(d.country, '') AS country
FROM (SELECT file, record_offset, regexp_extract(rtrim(CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END, '.'), '[^.]*$') AS tld FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records)) r
LEFT JOIN (SELECT tld, replace(country, '\', '') AS country FROM tld_countries) d ON r.tld = d.tld
