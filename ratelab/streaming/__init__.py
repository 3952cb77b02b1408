"""Streaming jobs that read from landing directories.

No job sets a watermark, so a late quote or a correction always updates its own day or hour.
Batch processing is idempotent, so restarting from the checkpoint neither loses nor duplicates
rows.

Each job takes ``every``, a trigger interval such as ``"1 hour"``. Without it, the job processes
all available files and stops.
"""
