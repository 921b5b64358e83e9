"""Batch jobs that read input folders and write tables and reports. All are safe to rerun."""
