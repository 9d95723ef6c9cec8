"""Clickstream warehouse jobs for a web shop, written as Spark DataFrame functions.

Sub-packages:

* ``functions``  - Column expressions (JSON value rendering, option shapes, prices,
  surrogate keys, calendar attributes, IPv4 parsing, page extraction).
* ``sources``    - readers and writers: raw event dumps, landed JSONL, tables, JSONL export.
* ``operators``  - DataFrame -> DataFrame jobs: normalisation, profiling, geolocation,
  product crawl resolution, staging models, star-schema marts and reports.
* ``streaming``  - Structured Streaming jobs: exactly-once landing loads and
  continuous event normalisation.
* ``plans``      - end-to-end jobs that read the named input tables from a folder.
"""

__version__ = "0.1.0"
