"""Runnable jobs over a folder of raw tables, and the daily refresh."""
