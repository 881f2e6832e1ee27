"""Batch jobs.

Each job takes DataFrames and returns a DataFrame. Its `run_...(spark, data_dir)` entry point loads
the input tables from a data directory and directs any writes to a new scratch directory.
"""
