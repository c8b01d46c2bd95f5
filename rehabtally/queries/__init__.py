"""Predefined queries. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs.

Queries that write tables use a new subdirectory of ``spark.checkpoint.dir``. To choose the output
directory, call the underlying job directly.
"""
