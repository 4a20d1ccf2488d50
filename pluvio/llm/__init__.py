"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function over DataFrames with its own
parameters, and a job of ``(spark, tables_dir)`` that applies it to the stored
tables.
"""
