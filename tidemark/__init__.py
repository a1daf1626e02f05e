"""tidemark: activity-log, order and record-stream analytics on Spark DataFrames.

Subpackages:

* ``sources``   - reading the raw tables and files, writing sinks, JDBC.
* ``functions`` - column expressions: JSON fields, URL parts, dates, UDFs.
* ``operators`` - reusable DataFrame-in / DataFrame-out operators
  (consecutive-day runs, gap sessions, top-N, keyed lists, region lookup).
* ``plans``     - the analyses, each a function ``(spark, data_dir, ...)``
  that reads the tables it needs and returns a lazy DataFrame.
* ``streaming`` - Structured Streaming jobs over Kafka-shaped records.
"""

__version__ = "0.1.0"
