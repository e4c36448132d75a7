"""Idempotent writers for tables, models and reports. Repeating a write never duplicates its output."""
