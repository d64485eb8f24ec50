"""Structured Streaming jobs that update tables incrementally as input arrives.

Each job produces the same result as its batch counterpart, however the input is batched, ordered
or duplicated, and resumes from the checkpoint in its ``target_dir``. By default a job processes
all available input and returns its table; with ``interval="30 minutes"`` it keeps running.
"""
