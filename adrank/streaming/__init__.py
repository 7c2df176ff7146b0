"""Structured Streaming jobs that update tables incrementally as files arrive.

By default, late rows are never dropped, and results are independent of batching, arrival order and
restarts. Each job stores its checkpoint and output under one directory, from which it resumes.
"""
