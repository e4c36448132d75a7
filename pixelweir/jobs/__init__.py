"""Batch jobs that take DataFrames and write their result tables to an output directory."""
