"""Batch jobs that apply operators to the study tables.

Every job takes a SparkSession and the input table directory, and returns its result. Jobs that
write output also take an ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
