"""Batch jobs.

Every job takes a SparkSession, the raw table directory and an ``output_dir``, and returns a DataFrame.
Use the same ``output_dir`` for all of a site's jobs so that they share listings, accounts and models.
If it is omitted, a job reads only the raw tables and writes to a new directory under ``spark.checkpoint.dir``.
"""
