SELECT file, record_offset, url,
       CASE WHEN http_header IS NOT NULL THEN payload_length END AS length,
       CASE WHEN http_header IS NOT NULL THEN lower(split_part(content_type, ';', 1)) END AS mime
FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records)
