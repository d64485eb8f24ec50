"""Batch jobs.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
output also take a ``target_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job holds its reference implementation, and the tests compare the two.
"""
