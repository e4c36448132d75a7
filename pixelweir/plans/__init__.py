"""Predefined queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Queries that write tables or models do so in a new directory under ``spark.checkpoint.dir``.
"""
