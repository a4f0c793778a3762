SELECT file, record_offset, url, content_type, http_status FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records) WHERE coalesce(contains(content_type, 'text/html'), false)
