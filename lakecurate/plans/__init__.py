"""Runnable jobs and queries over a folder of input tables."""
