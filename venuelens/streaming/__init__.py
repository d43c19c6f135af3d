"""Structured Streaming jobs.

Every job takes ``(spark, data_dir, out_dir, pace)``, processes the available input and returns its output table.
When restarted with the same ``out_dir``, it resumes from its checkpoint without losing or duplicating results.
"""
