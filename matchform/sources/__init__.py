"""I/O for season files, input tables, stored tables, reports and scratch space."""
