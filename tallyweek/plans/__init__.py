"""Batch jobs: each reads a data directory, applies operators, writes its outputs and returns a DataFrame.

A job takes ``(spark, data_dir)`` and, if it writes output, ``out_dir``. Without ``out_dir`` it writes to a new
directory under ``spark.checkpoint.dir``. Pass the same ``out_dir`` again to resume or rerun a job.
"""
