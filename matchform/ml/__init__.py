"""Three distributed match outcome classifiers and their validation utilities.

All three share one design: rows are cached as NumPy blocks, each pass returns aggregates whose
size is independent of the row count, and a single pass covers all cross-validation folds.
"""
