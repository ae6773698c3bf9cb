"""Batch jobs.

Each job provides a function that takes DataFrames or storage locations, and an entry point
``(spark, data_dir)`` that runs it on a directory of input tables.
"""
