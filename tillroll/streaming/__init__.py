"""Structured Streaming jobs: incremental landing, deduplication and running totals.

Deliveries arrive as files in an inbox folder, one file per delivery, and are
read with the file source in arrival order. Each job keeps a checkpoint, so a
restart resumes from the last committed batch without repeating or losing
lines.
"""
