"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes ``(spark, data_dir, out_dir, batches)``, processes any new files, and returns its output table.
Rerun it with the same ``out_dir`` to pick up new files or resume after an interruption. The site's data can
arrive years late, so no job sets a watermark or drops late rows.
"""
