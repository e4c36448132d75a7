"""Readers for stored tables, image folders and streams of JSON lines."""
