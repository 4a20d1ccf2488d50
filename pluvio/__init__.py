"""pluvio: rainfall-gauge analytics on Apache Spark.

The library ingests additive sensor readings (rain since the previous reading),
resamples them into zero-filled time buckets and calendar grids, packs the
series into aligned arrays or date-keyed documents, replays historical report
requests, and keeps totals current from a stream.  Every job is a plain
DataFrame / Structured Streaming plan: no Python UDF sits in a hot path.

Sub-packages
------------
functions   column expressions: wall-clock arithmetic, time-of-day parsing, exact sums
sources     readers for the stored tables, JSON payload parsing, writers
operators   reusable DataFrame operators (filters, resampling, grids, packing, replay)
plans       the report jobs, each a function of (spark, tables_dir, ...)
streaming   Structured Streaming jobs

``python -m pluvio JOB --tables DIR --out PATH`` runs one report job and
writes its result (``--list`` shows the jobs).
"""

__version__ = "0.1.0"
