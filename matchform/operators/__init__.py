"""DataFrame transformations for features, audits, profiling, folds and metrics."""
