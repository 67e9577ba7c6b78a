"""File-based batch jobs.

Each job validates its inputs up front, writes to fixed paths in the output directory and
logs summary metrics. Rerunning a job overwrites only its own outputs.
"""
