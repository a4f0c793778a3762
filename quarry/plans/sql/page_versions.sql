WITH captures AS (
  SELECT DISTINCT ON (file, record_offset) file, record_offset, url, warc_date,
         CASE WHEN warc_type = 'response' THEN payload END AS body
  FROM crawl_records
  WHERE warc_type IN ('response', 'revisit') AND url IS NOT NULL AND http_header IS NOT NULL
), compared AS (
  SELECT *, last_value(body IGNORE NULLS) OVER (
    PARTITION BY url ORDER BY warc_date, file, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS body_before
  FROM captures
), numbered AS (
  SELECT *, count(*) FILTER (WHERE body IS NOT NULL AND body IS DISTINCT FROM body_before) OVER (
    PARTITION BY url ORDER BY warc_date, file, record_offset ROWS UNBOUNDED PRECEDING) AS version
  FROM compared
)
SELECT url, CAST(version AS INTEGER) AS version, min(warc_date) AS first_seen, max(warc_date) AS last_seen,
       CAST(count(*) AS BIGINT) AS captures,
       first(file ORDER BY warc_date, file, record_offset) FILTER (WHERE body IS NOT NULL) AS file,
       first(record_offset ORDER BY warc_date, file, record_offset) FILTER (WHERE body IS NOT NULL) AS record_offset
FROM numbered WHERE version > 0 GROUP BY url, version
