SELECT file, record_offset, content_type, lower(split_part(content_type, ';', 1)) AS mime FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records)
