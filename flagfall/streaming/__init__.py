"""Structured Streaming jobs that incrementally update stored results as files arrive.

Late rows are never dropped, and results are independent of batch boundaries, arrival order and
restarts. Each job has a `run_...(spark, data_dir)` function that replays a recorded table through it.
"""
