"""quarry: crawl, geo, trade, click and text analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared table schemas, file readers (CSV, text, WARC,
  SequenceFile) and sinks (report lines, key-TAB-count files).
* ``functions`` -- column expressions built only from Spark built-ins
  (host and suffix of a URL, stylesheet matching, Dutch numbers, RD
  reprojection, trade-line parsing, tokenising).
* ``operators`` -- DataFrame-to-DataFrame operators for each workload.
* ``plans``     -- end-to-end jobs that read tables from a folder, run the
  operators and write their outputs.
* ``streaming`` -- Structured Streaming jobs over the trade feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
