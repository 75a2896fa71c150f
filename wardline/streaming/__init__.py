"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames and an output folder, which also holds its checkpoint. When
restarted on the same folder, a job resumes from the checkpoint without losing or double-counting rows.
"""
