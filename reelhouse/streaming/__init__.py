"""Structured Streaming jobs over arriving snapshot files.

Files land in a folder; each micro-batch holds whole files.  Progress is
kept in the stream checkpoint, and every micro-batch publishes its output
idempotently, so a restart neither loses nor repeats a file.
"""
