"""Batch jobs. Each reads input tables, writes to a caller-supplied directory, and returns a report."""
