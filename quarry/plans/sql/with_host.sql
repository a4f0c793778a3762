SELECT file, record_offset, url, CASE WHEN length(url) - length(replace(url, '/', '')) >= 2 THEN split_part(url, '/', 3) END AS host FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records)
