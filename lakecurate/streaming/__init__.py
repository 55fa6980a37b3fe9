"""Structured Streaming jobs over landed change files and CSV exports."""
