"""End-to-end jobs: each reads named tables from a folder and returns its result.

Every job takes ``(spark, base)`` where ``base`` holds ``<table>.parquet`` files; jobs with
an output take its location as a further argument. The ``*_SQL`` constants state the same
results in plain SQL over the same tables and serve as independent checks.
"""
