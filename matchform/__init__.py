"""Pre-match features and outcome models for football results, on Spark."""

__version__ = "0.1.0"
