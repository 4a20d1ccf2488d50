"""Report jobs.

Each module holds DataFrame-level report functions (readings in, report out)
and ``*_job`` functions of ``(spark, tables_dir, ...)`` that read the stored
tables and return the report as a lazy DataFrame.
"""
