"""Batch jobs. Each takes a SparkSession and the raw table directory and returns a DataFrame.

Jobs that write output also take an ``output_dir`` and write only to named paths under it.
If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""
