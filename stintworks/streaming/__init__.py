"""Structured Streaming jobs that incrementally update tables as raw rows arrive.

Each job takes raw streams (``InputTables.stream``) and a folder, and returns an unstarted writer. Set a trigger and
start it, or pass it to ``runner.run_available_now``. A job restarted on the same folder resumes from its checkpoint.
No job uses a watermark: timing data can be corrected days later, so late rows are never dropped.
"""
