"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to scratch space. The tests compare job
results against the equivalent reference queries in ``sql/``.
"""
