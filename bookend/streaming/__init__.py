"""Structured Streaming jobs.

Each job is a class that takes an input, an output folder and a state folder, and can be restarted
without data loss or duplicates. Each has a companion function ``job(spark, data_dir)`` that replays
stored logs through the job and returns the result.
"""
