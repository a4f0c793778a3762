SELECT warc_type, lower(split_part(content_type, ';', 1)) AS mime,
       CAST(count(*) AS BIGINT) AS records, CAST(sum(payload_length) AS BIGINT) AS payload_bytes
FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records) GROUP BY ALL
