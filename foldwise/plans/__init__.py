"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that write output also take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a job with the same ``out_dir`` reuses all completed outputs.

Each ``<name>_sql`` module holds DuckDB reference queries for the exact results of module
``<name>``. The tests compare the job output against them.
"""
