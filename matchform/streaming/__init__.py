"""Structured Streaming jobs that maintain tables incrementally.

Each job takes streaming DataFrames from any source and a folder for its table and checkpoint.
Results are independent of batching, arrival order and restarts, and late data is never dropped.
"""
