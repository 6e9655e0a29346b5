"""loglens: log, event-stream and keyed-store analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (tokenising, IP and URL parsing, phone labels, UTC time).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (aggregations, joins, rankings,
  change-log folds, wide-column cell operations, PageRank, logistic regression).
- ``sources``: readers and writers (tables, delimited text, JSON, Parquet, JDBC, files, Kafka).
- ``streaming``: Structured Streaming jobs with recoverable state and idempotent sinks.
- ``plans``: end-to-end jobs that read named tables from a folder and compose operators.
"""

__version__ = "0.1.0"
