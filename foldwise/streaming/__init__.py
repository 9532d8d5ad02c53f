"""Structured Streaming jobs.

Each job processes all available files in its input table and returns the up-to-date result. Rerun
it with the same ``out_dir`` to process new files; processing is exactly-once, even if the previous
run was interrupted. Modules named ``<name>_sql`` contain the equivalent DuckDB SQL queries.
"""
