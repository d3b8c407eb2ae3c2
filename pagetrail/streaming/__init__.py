"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one output directory. Restarting with the same directory
resumes from the checkpoint, and replaying a batch is idempotent.
"""
