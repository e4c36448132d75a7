"""Spark ML stages for image classification."""
