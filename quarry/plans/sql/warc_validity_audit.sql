SELECT file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE url IS NOT NULL AND regexp_matches(url, '[^A-Za-z0-9._~:/?#\[\]@!$&''()*+,;=%-]')) AS BIGINT) AS bad_uri,
       CAST(count(*) FILTER (WHERE octet_length(encode(http_header)) > 32768) AS BIGINT) AS big_http_header
FROM (SELECT DISTINCT ON (file, record_offset) * FROM crawl_records) GROUP BY file
